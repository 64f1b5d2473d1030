"""Align the tokens of two tokenizers, and count across the corpus which ids go together.

Both tokenizers split the same bytes.  Within a block of texts an as-of merge, keyed by document,
finds the token of the other side that covers each token's start; the union of both directions is
every overlapping pair.  A pair with equal ends closes a group, so groups are the shortest stretches
where both sides begin and end together.  Tokens of one group are linked, each with each.

Null and empty texts have no tokens, nor has a text that the SentencePiece model changes (it reads
U+2581 as a space).  An empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from alpenglow.llm.arrow_columns import add_columns
from alpenglow.llm.byte_pairs import BytePairs, default_vocabulary, read_vocabulary
from alpenglow.llm.subword import MARK, default_model, model_bytes, ragged
from alpenglow.llm.words import blocks
from alpenglow.runtime import cut_lineage

BLOCK_BYTES = 1 << 21
ID_BITS = 32
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


class Side(NamedTuple):
    """Tokens of a block on one side: id, text, end in the joined bytes, size and group."""

    id: np.ndarray
    text: np.ndarray
    end: np.ndarray
    size: np.ndarray
    group: np.ndarray


class Links(NamedTuple):
    """A block's linked id pairs (A id above, B id below); then, text by text, places among them.

    ``text``, ``at`` and ``times`` say which text holds which pair in how many links.
    """

    pairs: np.ndarray
    text: np.ndarray
    at: np.ndarray
    times: np.ndarray


class Aligner:
    """A byte-level BPE vocabulary (A) beside a SentencePiece model (B)."""

    def __init__(self, vocabulary: BytePairs, model: bytes) -> None:
        self.a, self.b = vocabulary, SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        surface = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode()
                   for i, p in enumerate(pieces)]
        self.size = np.array([len(s) for s in surface])
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(surface), np.uint8)

    def tokens(self, texts: pa.Array) -> tuple[Side, Side]:
        """Tokens of both sides for texts with a space put in front, groups still to be found."""
        plain = texts.fill_null("").to_pylist()
        pieces = [np.array(ids, np.int64) for ids in self.b.encode(plain, num_threads=1)]
        for i, (text, ids) in enumerate(zip(plain, pieces)):
            joined = self.data[ragged(self.start[ids], self.size[ids])].tobytes()
            if not text or joined != b" " + text.encode():
                plain[i], pieces[i] = None, ids[:0]
        spaced = pc.binary_join_element_wise(" ", pa.array(plain, pa.string()), "")
        ids = self.a.encode(spaced)
        sides = []
        for flat, count, size in (
                (ids.flatten().to_numpy(), ids.value_lengths().fill_null(0).to_numpy(), self.a.size),
                (np.concatenate([*pieces, np.zeros(0, np.int64)]), [len(p) for p in pieces], self.size)):
            sides.append(Side(flat.astype(np.int64), np.repeat(np.arange(len(plain)), count),
                              np.cumsum(size[flat]), size[flat], np.zeros(len(flat), np.int64)))
        return sides[0], sides[1]

    def align(self, texts: pa.Array) -> tuple[Side, Side]:
        """Tokens of both sides with their groups, numbered through the block."""
        a, b = self.tokens(texts)
        if not len(a.id):
            return a, b
        one = pd.DataFrame({"at": a.end - a.size, "text": a.text, "a": np.arange(len(a.id))})
        two = pd.DataFrame({"at": b.end - b.size, "text": b.text, "b": np.arange(len(b.id))})
        both = (pd.merge_asof(one, two, on="at", by="text"), pd.merge_asof(two, one, on="at", by="text"))
        overlap = np.concatenate([m["a"].to_numpy() * len(b.id) + m["b"].to_numpy() for m in both])
        overlap.sort(kind="stable")
        overlap = overlap[np.diff(overlap, prepend=-1) > 0]
        in_a, in_b = np.divmod(overlap, len(b.id))
        closes = a.end[in_a] == b.end[in_b]
        group = np.cumsum(closes) - closes
        a.group[in_a], b.group[in_b] = group, group
        return a, b


def repeats(side: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, id) of a side and how often each occurs, in group order."""
    key = np.sort((side.group << ID_BITS) + side.id, kind="stable")
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first] >> ID_BITS, key[first] & (1 << ID_BITS) - 1, np.diff(np.r_[first, len(key)])


def links(a: Side, b: Side) -> Links:
    """Every id pair that a text links.  Repeated ids of a group are counted, not spelt out."""
    a_group, a_id, a_times = repeats(a)
    b_group, b_id, b_times = repeats(b)
    text = np.zeros(a_group[-1] + 1 if len(a_group) else 0, np.int64)
    text[a.group] = a.text
    width = np.bincount(b_group, minlength=len(text))
    partner = ragged((np.cumsum(width) - width)[a_group], width[a_group])
    owner = np.repeat(np.arange(len(a_id)), width[a_group])
    pairs, place = np.unique((a_id[owner] << ID_BITS) + b_id[partner], return_inverse=True)
    key = text[a_group[owner]] * max(len(pairs), 1) + place
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    times = (a_times[owner] * b_times[partner])[order]
    return Links(pairs, *np.divmod(key[order][first], max(len(pairs), 1)),
                 np.add.reduceat(times, first) if len(first) else times)


@cache
def decimals(count: int) -> np.ndarray:
    """The numbers below ``count`` as decimal digits, in rows of seven bytes padded with 0."""
    return np.frombuffer(np.array([str(i) for i in range(count)], "S7").tobytes(), np.uint8).reshape(-1, 7)


def group_digests(a: Side, b: Side, n_texts: int) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``; empty without tokens.

    A token takes eight bytes, its decimal id first and the sign behind it last; unused ones are cut.
    """
    count_a, count_b = (np.bincount(s.group, minlength=1) for s in (a, b))
    cells = np.zeros((len(a.id) + len(b.id), 8), np.uint8)
    last_a, last_b = (np.r_[np.diff(s.group) > 0, True][:len(s.id)] for s in (a, b))
    place_a = np.arange(len(a.id)) + (np.cumsum(count_b) - count_b)[a.group]
    place_b = np.arange(len(b.id)) + np.cumsum(count_a)[b.group]
    digits = decimals(1 << int(max(a.id.max(initial=1), b.id.max(initial=1))).bit_length())
    for side, place, last, sign in ((a, place_a, last_a, "|"), (b, place_b, last_b, ";")):
        cells[place, :7] = digits[side.id]
        cells[place, 7] = np.where(last, ord(sign), ord(","))
    used = cells != 0
    tokens = np.bincount(a.text, minlength=n_texts) + np.bincount(b.text, minlength=n_texts)
    ends = np.r_[0, np.cumsum(used.sum(axis=1))][np.r_[0, np.cumsum(tokens)]]
    data = cells[used].tobytes()
    return [sha256(data[low:high - 1]).hexdigest() if high > low else "" for low, high in zip(ends[:-1], ends[1:])]


def token_groups(aligner: Aligner, texts: pa.Array) -> pa.Array:
    """Groups of every text as lists of (A ids, B ids)."""
    out = []
    for part in blocks(texts, BLOCK_BYTES):
        a, b = aligner.align(texts.slice(part.first, part.last - part.first))
        rows = [[] for _ in range(part.last - part.first)]
        cut_a, cut_b = (np.split(s.id, np.flatnonzero(np.diff(s.group)) + 1) for s in (a, b))
        first = np.flatnonzero(np.diff(a.group, prepend=-1))
        for text, ids_a, ids_b in zip(a.text[first], cut_a, cut_b):
            rows[text].append({"a": ids_a, "b": ids_b})
        out += rows
    return pa.array(out, pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])))


def align_tokens(docs: DataFrame, vocabulary: str, model: str, text: str = "text",
                 groups: str = "groups") -> DataFrame:
    """Add the aligned groups of ``text``: an array of (``a`` ids, ``b`` ids) in text order."""
    aligner = Aligner(read_vocabulary(vocabulary, specials=False), model_bytes(model))
    return add_columns(docs, aligner, [(text, groups, "array<struct<a:array<int>,b:array<int>>>", token_groups)])


def lists(values: np.ndarray, count: np.ndarray) -> pa.Array:
    """Cut flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(count)], pa.int32()), pa.array(values))


def aligned_texts(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """One row per document with its figures; about two megabytes of text form a block.

    A block numbers its linked id pairs.  ``new`` lists the numbers that no earlier text of the block
    links, ``pairs`` their ids and ``holders`` how many documents of the block link each.  ``pair_at``
    and ``times`` say which pairs a document links, and in how many links.
    """
    sent = docs.sparkSession.sparkContext.broadcast(aligner)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in blocks(batch.column("text"), BLOCK_BYTES):
                n = part.last - part.first
                a, b = sent.value.align(batch.column("text").slice(part.first, n))
                found = links(a, b)
                begins = np.diff(a.group, prepend=-1) > 0
                owner = np.zeros(len(found.pairs), np.int64)
                owner[found.at[::-1]] = found.text[::-1]  # the first text is written last
                new = np.argsort(owner, kind="stable")
                n_new, n_pairs = (np.bincount(text, minlength=n) for text in (owner, found.text))
                row = {
                    "doc_id": batch.column("doc_id").slice(part.first, n), "block": np.full(n, number),
                    "n_a": np.bincount(a.text, minlength=n), "n_b": np.bincount(b.text, minlength=n),
                    "n_groups": np.bincount(a.text[begins], minlength=n),
                    "n_links": np.bincount(found.text, found.times, n).astype(np.int64),
                    "groups_sha256": pa.array(group_digests(a, b, n), pa.string()),
                    "new": lists(new.astype(np.int32), n_new), "pairs": lists(found.pairs[new], n_new),
                    "holders": lists(np.bincount(found.at, minlength=len(new))[new], n_new),
                    "pair_at": lists(found.at.astype(np.int32), n_pairs), "times": lists(found.times, n_pairs)}
                yield pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v)
                                                  for v in row.values()], list(row))
                number += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, block long, " + ", ".join(f"{n} long" for n in FIGURES) + ", groups_sha256 string, "
        "new array<int>, pairs array<long>, holders array<long>, pair_at array<int>, times array<long>")


def pair_counts(found: DataFrame) -> DataFrame:
    """``part, new, count, best`` per block: corpus-wide documents per pair, and whether its A id has no higher one."""
    held = found.select("block", F.explode(F.arrays_zip("new", "pairs", "holders")).alias("_held"))
    held = held.select("block", "_held.*")
    rivals = Window.partitionBy(F.shiftright("pairs", ID_BITS))  # no more rows than B has ids
    total = held.groupBy("pairs").agg(F.sum("holders").alias("count"))
    total = total.withColumn("best", F.col("count") == F.max("count").over(rivals))
    return held.join(total, "pairs").select(F.col("block").alias("part"), "new", "count", "best")


def link_statistics(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Figures of every document's alignment against the whole corpus.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best`` (links whose id pair is held by as many
    documents as any pair of its A id), ``count_sum`` (documents per pair, summed over the links) and
    ``groups_sha256``.  A task holds one block at a time, however large the corpus is.
    """
    aligner = Aligner(read_vocabulary(vocabulary, specials=False), model_bytes(model))
    found = cut_lineage(aligned_texts(docs, aligner))
    names = ["doc_id", *FIGURES, "n_best", "count_sum", "groups_sha256"]

    def add_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
        place = counts["new"].to_numpy()
        owner = np.repeat(np.arange(len(texts)), pc.list_value_length(texts["pair_at"]).to_numpy())
        at, times = (pc.list_flatten(texts[name]).to_numpy() for name in ("pair_at", "times"))
        for name, source in (("n_best", "best"), ("count_sum", "count")):
            value = np.zeros(len(place), np.int64)
            value[place] = counts[source].to_numpy()
            sums = np.zeros(len(texts), np.int64)
            np.add.at(sums, owner, times * value[at])
            texts = texts.append_column(name, pa.array(sums))
        return texts.select(names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = found.select("block", *names[:5], "groups_sha256", "pair_at", "times")
    return texts.groupBy("block").cogroup(pair_counts(found).groupBy("part")).applyInArrow(
        add_up, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:7]) + ", groups_sha256 string")


def document_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Alignment figures of every document; ``folder`` holds both tokenizer files."""
    vocabulary, model = default_vocabulary(), default_model()
    if folder:
        vocabulary, model = (os.path.join(folder, os.path.basename(path)) for path in (vocabulary, model))
    return link_statistics(spark.read.parquet(f"{root}/documents.parquet"), vocabulary, model)
