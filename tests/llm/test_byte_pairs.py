"""Byte-level BPE against the tokenizers library; all texts are made up, some of them broken on purpose."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from alpenglow.llm import byte_pairs

ODD = ["", "a", "aaaaaaa" * 50, "x<|endoftext|>y<|endoftext|> !<|endoftext|>", "  \n\n  a  b\t\tc 's don't I'LL",
       "日本語テキスト 😀😀 ՘՘ ͸b \U0001e6c0x", "\x85\x1c 　z", "٣٤٥ ⅷ ²", "\0\x01", " " * 3000 + "x"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_pairs.default_vocabulary())


def test_ids_equal_those_of_the_library(library):
    draw = random.Random(7)
    signs = "ab 's\n\t!<|>éЖ日՘\U00012fff9٣ ​"
    texts = ODD + ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(2000)]
    texts.append("word and space " * 150_000)
    model = byte_pairs.read_vocabulary(byte_pairs.default_vocabulary())
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert model.decode(ids).to_pylist() == texts


def test_special_tokens_can_be_plain_text(library):
    plain = Tokenizer.from_file(byte_pairs.default_vocabulary())
    plain.encode_special_tokens = True
    model = byte_pairs.read_vocabulary(byte_pairs.default_vocabulary(), specials=False)
    assert model.encode(pa.array(ODD)).to_pylist() == [
        e.ids for e in plain.encode_batch(ODD, add_special_tokens=False)]


def test_columns_keep_nulls_and_other_columns(table):
    docs = table([(1, "Some text"), (1, "Some text"), (2, None), (None, "")])
    path = byte_pairs.default_vocabulary()
    back = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path, text="size")
    assert back.columns == ["doc_id", "text", "kept", "ids", "size"]
    rows = sorted(((r.doc_id, r.text, r.ids and len(r.ids), r.size) for r in back.collect()), key=str)
    assert rows == [(1, "Some text", 2, "Some text")] * 2 + [(2, None, None, None), (None, "", [], "")]
    assert byte_pairs.encode_texts(docs.limit(0), path).count() == 0


def test_document_digests(spark, table, library, tmp_path):
    texts = {1: "Two words", 2: None, 3: "x<|endoftext|>", 4: ""}
    table(texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    for row in byte_pairs.document_round_trips(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
