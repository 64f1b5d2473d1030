"""The text operators against brute force, exact round trips and worked cases."""

import hashlib
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from alpenglow.llm import (byte_spans, class_model, decontamination, exact_dedup, language,
                           page_text, quality, sentence_spans, similarity_join, subword)

ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "one"), (5, "éÉ 日本"), (6, "one")]


def prose(seed: int, n: int) -> str:
    """Made-up words, a full stop after every ninth."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("aeiorstnl") for _ in range(draw.randint(2, 8))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


def by_id(frame, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in frame.collect()}


def test_exact_copies(table):
    long = prose(1, 3000)
    found = by_id(exact_dedup.exact_duplicates(table([*ODD, (7, long), (9, long), (8, long + " ")])),
                  "keep_id", "group_size", "kept")
    assert found == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (6, 2, False),
                     5: (5, 1, True), 6: (6, 2, True), 7: (9, 2, False), 9: (9, 2, True),
                     8: (8, 1, True)}
    assert exact_dedup.exact_duplicates(table([])).count() == 0


def test_chunk_names_are_replaced_when_they_collide(table):
    texts = table([(i, prose(i, 20)) for i in range(40)])
    recipes = exact_dedup.chunk_recipes(texts, bits=3)
    assert recipes.select("recipe").distinct().count() == 40


def test_repeated_bytes_match_brute_force(table):
    shared = prose(2, 60)
    rows = [*ODD, (10, shared), (11, prose(3, 40) + shared + prose(4, 5)), (12, "is " * 90),
            (13, shared[:150] + prose(5, 9) + shared[100:300]), (14, "é" * 200), (15, "x" * 99)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            part = data[i:i + 100]
            if part in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected[doc_id] = (len(data), sum(gone), (b"\0" + gone).count(b"\0\1"),
                            hashlib.sha256(kept).hexdigest())
    found = byte_spans.remove_repeated_bytes(table(rows))
    assert by_id(found, "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_similar_documents_link(table):
    base = prose(6, 200).split()
    near = [" ".join([*base[:i * 20], "changed", *base[i * 20 + 1:]]) for i in range(1, 6)]
    rows = [*ODD, *((20 + i, t) for i, t in enumerate(near)), (30, prose(7, 200))]
    found = by_id(similarity_join.similarity_components(table(rows), 4, 85), "n_shingles", "component_id")
    assert [found[i][1] for i in range(20, 25)] == [20] * 5
    assert found[30][1] == 30 and found[4][1] == found[6][1] == 4
    assert found[1] == (0, 1) and found[2] == (0, 2)


def test_repeated_sentences_go(table):
    passage = prose(8, 63)
    rows = [*ODD, (40, "Start here now. " + passage), (41, "Other words. " + passage + " Last bit.")]
    found = by_id(sentence_spans.remove_repeated_sentences(table(rows)), "text", "n_removed")
    assert found[40][1] == 0
    assert found[41][0] == "Other words. Last bit." and found[41][1] == 7


def test_benchmark_passages_survive_substitutions(spark, table):
    item = prose(9, 30).split()
    changed = [*item[:7], "new", *item[8:19], "other", *item[20:]]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "")], "item_id long, text string")
    rows = [*ODD, (50, prose(10, 50) + " " + " ".join(changed)), (51, prose(11, 80))]
    found = by_id(decontamination.benchmark_overlap(table(rows), benchmark), "contaminated", "items")
    assert {i for i, row in found.items() if row[0]} == {50} and found[50][1] == [5]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer folder")
def test_pieces_equal_the_library(table):
    draw = random.Random(12)
    texts = [t for _, t in ODD] + ["".join(draw.choice("aeinrst hlo.,T\n é日\U0001f389<1")
                                           for _ in range(60)) for _ in range(200)]
    model = subword.default_model()
    encoded = subword.encode_pieces(table(list(enumerate(texts))), model)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert by_id(encoded, "ids") == {i: (None if t is None else library.encode(t),)
                                     for i, t in enumerate(texts)}
    assert by_id(subword.decode_pieces(encoded, model, text="back"), "back") == {
        i: (t,) for i, t in enumerate(texts)}


def test_language_of_unseen_texts(spark):
    """Two made-up languages with different letters, plus texts without letters."""
    draw = random.Random(13)
    rows = [(i, " ".join("".join(draw.choice("abcde" if i % 2 else "vwxyz") for _ in range(5))
                         for _ in range(30)), "one" if i % 2 else "two") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", "one")],
                                 "doc_id long, text string, lang string")
    found = by_id(language.identify_languages(docs, F.col("doc_id") < 100, windows=100), "lang_pred")
    assert all(found[i][0] == lang for i, _, lang in rows)
    assert found[900] == found[901] == ("und",)


def test_quality_rules_find_shouting(spark, table):
    docs = [(i, prose(i, 60).upper() + "!!" if i % 3 == 0 else prose(i, 60)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    scored = quality.score_quality(table([*docs, (900, None)]), labels, F.col("doc_id") < 200)
    found = by_id(scored, "predicted", "score")
    assert all(found[i][0] == int(i % 3 > 0) for i in range(200, 300))
    assert 0 <= found[900][1] <= 1


def test_class_model_beats_single_words(table):
    """Words of two made-up languages never mix, which only the class model can know."""
    draw = random.Random(14)
    sides = [[f"{c}{i}" for i in range(30)] for c in "ab"]
    rows = [(i, " ".join(draw.choices(sides[i % 2], k=40))) for i in range(200)]
    found = by_id(class_model.score_texts(table([*rows, (900, None)]), F.col("doc_id") < 150),
                  "n_tokens", "score", "base_score")
    assert found[900][0] == 1
    assert all(found[i][1] > found[i][2] for i in range(150, 200))


def test_page_text():
    page = ("<title>t</title><nav><li>menu</nav><div class='cookie-note'>we use</div><article>"
            "<h1>A &amp; b</h1><p>one<br>two<p>three<script>'</p>'</script><div id=comments>hi</div>"
            "</article><footer>end</footer>")
    shop = ["<div>Big sale ends this very week</div><p>" + prose(i, 12) + "</p>" for i in range(4)]
    texts = page_text.main_texts([page_text.page_blocks(p) for p in [page, "", *shop]])
    assert texts == ["A & b\none two\nthree", "", *(prose(i, 12) for i in range(4))]
