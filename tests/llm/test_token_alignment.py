"""Token alignment against plain loops; all texts here are made up."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from alpenglow.llm import token_alignment
from alpenglow.llm.byte_pairs import byte_letters, default_vocabulary
from alpenglow.llm.subword import default_model

TEXTS = {1: "The unbelievable tokenisation of words", 2: "The words", 3: None, 4: "", 5: "The words",
         6: "x<|endoftext|> <s>y</s>", 7: "a▁b", 8: "  spaces   and\n\n\ttabs  ", 9: "aaaaaaaaaaa" * 40,
         10: "naïve Ünïcödé 日本語 😀", 11: "The The The of of", 12: " 　"}


@pytest.fixture(scope="module")
def groups():
    """Groups of every text: tokens are cut wherever both sides end together."""
    first = Tokenizer.from_file(default_vocabulary())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=default_model())
    letters, found = byte_letters(), {}
    for doc, text in TEXTS.items():
        found[doc] = []
        if not text:
            continue
        ids_a = first.encode(" " + text, add_special_tokens=False).ids
        size_a = [len(bytes(letters[c] for c in first.id_to_token(i))) for i in ids_a]
        ids_b = second.encode(text)
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if b"".join(bytes_b) != b" " + text.encode():
            continue
        ends_a = {sum(size_a[:i + 1]) for i in range(len(ids_a))}
        ends_b = {len(b"".join(bytes_b[:i + 1])) for i in range(len(ids_b))}
        group_a, group_b, at_a, at_b = [], [], 0, 0
        for end in sorted(ends_a | ends_b):
            if end in ends_a:
                group_a.append(ids_a[at_a])
                at_a += 1
            if end in ends_b:
                group_b.append(ids_b[at_b])
                at_b += 1
            if end in ends_a and end in ends_b:
                found[doc].append((group_a, group_b))
                group_a, group_b = [], []
    return found


def test_groups(table, groups):
    rows = token_alignment.align_tokens(table(TEXTS.items()), default_vocabulary(), default_model()).collect()
    assert {r.doc_id: [(g.a, g.b) for g in r.groups] for r in rows} == groups
    assert groups[7] == [] and len(groups[9]) > 1


def test_figures(spark, table, groups, tmp_path):
    table(TEXTS.items()).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    links = {doc: Counter((a, b) for left, right in found for a in left for b in right)
             for doc, found in groups.items()}
    held = Counter(pair for found in links.values() for pair in found)
    highest = defaultdict(int)
    for (a, _), count in held.items():
        highest[a] = max(highest[a], count)
    expected = set()
    for doc, found in groups.items():
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        expected.add((doc, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found),
                      links[doc].total(), sum(n for pair, n in links[doc].items() if held[pair] == highest[pair[0]]),
                      sum(n * held[pair] for pair, n in links[doc].items()),
                      sha256(written.encode()).hexdigest() if found else ""))
    rows = token_alignment.document_alignment(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS) and {tuple(r) for r in rows} == expected


def test_texts_without_tokens(table):
    docs = table([(1, None), (1, None), (2, "")])
    paths = default_vocabulary(), default_model()
    assert [tuple(r)[1:] for r in token_alignment.link_statistics(docs, *paths).collect()] == [(0,) * 6 + ("",)] * 3
    assert token_alignment.link_statistics(docs.limit(0), *paths).count() == 0


def test_stored_rows_hold_one_text(table):
    aligner = token_alignment.Aligner(token_alignment.read_vocabulary(default_vocabulary(), specials=False),
                                      token_alignment.model_bytes(default_model()))
    rows = token_alignment.aligned_texts(table((i, "The words") for i in range(40)).coalesce(1), aligner).collect()
    assert sorted(r.doc_id for r in rows) == list(range(40)) and len({r.block for r in rows}) == 1
    assert {len(r.pair_at) for r in rows} == {len(rows[0].pairs)}
    assert sorted(len(r.pairs) for r in rows)[:-1] == [0] * 39 and set(rows[0].holders) == {40}
