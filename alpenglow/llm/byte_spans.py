"""Repeated byte strings removed from texts, found by hashed pieces and sorting.

Every 100-byte string that also starts earlier (in a text of smaller id, or earlier in the same
text) is removed; overlapping strings add up, and all are judged on the input.

1. Texts are covered with anchored pieces.  Pieces whose anchor occurs once hold no repeat.
2. Of equal pieces all but the first are removed whole; no text moves for that.
3. Different pieces that share an anchor may still share strings, and a piece of periodic text
   may repeat its own.  Their texts are dealt by
   anchor into groups of bounded size.  All places of a group are sorted by four bytes, then
   again by the four bytes before, and so on: after 25 rounds, rows that are still together
   agree in 100 bytes.
4. Anchors with very many pieces are taken string by string: an aggregate finds where each string
   starts first, combined before the shuffle, and a join marks the later starts.

Null texts are empty.  Texts under 100 bytes stay whole, and so do rows without an id.  Ids must
be integers; rows that share an id and differ in text are judged as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alpenglow.llm.bitmaps import collect_bitmap, has_bit, id_bit, id_bitmap, sliced
from alpenglow.llm.byte_pieces import LENGTH, pieces
from alpenglow.llm.words import blocks
from alpenglow.runtime import cut_lineage

FILTER_BITS = 27
CROWD = 2000
GROUP_PIECES = 4000
STEP = 4


def repeated_anchor_bits(docs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks the anchors that occur more than once."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = pieces(block)
                anchor, n = np.unique(np.r_[found.anchor, found.anchor[found.folded]],
                                      return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(np.minimum(n, 2).astype(np.int32))],
                    ["anchor", "n"])

    repeated = (docs.select("text").mapInArrow(anchors, "anchor long, n int")
                .groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1"))
    return collect_bitmap(repeated, F.shiftrightunsigned("anchor", 64 - FILTER_BITS), FILTER_BITS)


def candidate_pieces(docs: DataFrame) -> DataFrame:
    """Pieces whose anchor repeats: ``anchor, content, doc_id, start, strings, folded, again``.

    ``again`` marks a piece that stood earlier in the same text, ``folded`` one that may repeat
    a string inside itself.
    """
    marked = docs.sparkSession.sparkContext.broadcast(repeated_anchor_bits(docs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            for block in blocks(batch.column(1)):
                found = pieces(block)
                bit = (found.anchor >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                hit = np.flatnonzero(has_bit(marked.value, bit))
                text, start, strings, anchor, content, folded = (x[hit] for x in found)
                order = np.lexsort((start, content, anchor, text))
                again = np.zeros(len(hit), bool)
                again[order[1:]] = np.logical_and.reduce(
                    [x[order][1:] == x[order][:-1] for x in (text, anchor, content)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                     batch.column(0).take(pa.array(text + block.first)),
                     pa.array((start - block.bounds[text]).astype(np.int32)),
                     pa.array(strings.astype(np.int32)), pa.array(folded), pa.array(again)],
                    ["anchor", "content", "doc_id", "start", "strings", "folded", "again"])

    return docs.mapInArrow(find, "anchor long, content long, doc_id long, start int, strings int, "
                                 "folded boolean, again boolean")


def merged_classes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places that agree in 100 bytes with another place, and the class of each.

    Places count over the concatenated texts.  Rows leave the sorting as soon as no other row
    shares their prefix, so unlike texts cost a few rounds only.
    """
    data = np.frombuffer(b"".join(texts) + b"\0" * STEP, np.uint8)
    size = len(data) - STEP
    bounds = np.cumsum([0, *map(len, texts)])
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(size)
    offset = np.arange(size) - np.repeat(bounds[:-1], np.diff(bounds))
    wide = np.zeros(size, np.uint32)
    for i in range(STEP):
        wide = (wide << np.uint32(8)) | data[i:size + i]
    symbols = np.unique(wide, return_inverse=True)[1]
    symbol = symbols.astype(np.uint16 if symbols.max(initial=0) < 1 << 16 else np.int32)
    at = np.flatnonzero(left >= STEP)
    order = np.argsort(symbol[at], kind="stable")
    at = at[order]
    new = np.r_[True, symbol[at][1:] != symbol[at][:-1]][:len(at)]
    for _ in range(LENGTH // STEP - 1):
        alone = new & np.r_[new[1:], True]
        group = np.cumsum(new)
        keep = ~alone & (offset[at] >= STEP)
        at, group = at[keep] - STEP, group[keep]
        before = symbol[at]
        order = np.argsort(before, kind="stable")
        at, group, before = at[order], group[order], before[order]
        new = np.r_[True, (before[1:] != before[:-1]) | (group[1:] != group[:-1])][:len(at)]
    shared = ~(new & np.r_[new[1:], True][:len(at)])
    return at[shared], np.cumsum(new)[shared]


def later_repeats(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of strings in a group of pieces that also start earlier: ``doc_id, start, strings``."""
    texts = group["text"].tolist()
    at, kind = merged_classes(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    piece = np.searchsorted(bounds, at, side="right") - 1
    doc = group["doc_id"].to_numpy()[piece]
    start = group["start"].to_numpy()[piece] + at - bounds[piece]
    order = np.lexsort((start, doc, kind))
    doc, start, kind = doc[order], start[order], kind[order]
    lead = np.r_[True, kind[1:] != kind[:-1]][:len(kind)]
    first = np.maximum.accumulate(np.where(lead, np.arange(len(kind)), 0))
    later = (doc != doc[first]) | (start != start[first])
    hits = np.unique(np.column_stack([doc[later], start[later]]), axis=0)
    opens = np.flatnonzero(np.r_[True, (np.diff(hits[:, 0]) != 0) | (np.diff(hits[:, 1]) != 1)][:len(hits)])
    return pd.DataFrame({"doc_id": hits[opens, 0], "start": hits[opens, 1].astype(np.int32),
                         "strings": np.diff(np.r_[opens, len(hits)]).astype(np.int32)})


def with_pieces(docs: DataFrame, contested: DataFrame) -> DataFrame:
    """Documents that hold contested pieces, with these: ``doc_id, text, wanted``."""
    marked = docs.sparkSession.sparkContext.broadcast(id_bitmap(contested))

    def may_hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            yield batch.select([0, 1]).filter(pa.array(has_bit(marked.value, batch.column(2).to_numpy())))

    wanted = contested.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "strings")).alias("wanted"))
    return (docs.select("doc_id", "text", id_bit("doc_id").alias("bit"))
            .mapInArrow(may_hold, "doc_id long, text string")
            .join(wanted, "doc_id").select("doc_id", "text", "wanted"))


def crowded_repeats(docs: DataFrame, crowded: DataFrame) -> DataFrame:
    """Strings of crowded pieces that also start earlier: ``doc_id, start, strings``."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, marks in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                start = [i for m in marks for i in range(m["start"], m["start"] + m["strings"])]
                string = [hashlib.blake2b(data[i:i + LENGTH], digest_size=16).digest() for i in start]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(string, pa.binary()), pa.array([doc_id] * len(start), pa.int64()),
                     pa.array(start, pa.int32())], ["string", "doc_id", "start"])

    strings = cut_lineage(with_pieces(docs, crowded).mapInArrow(
        digests, "string binary, doc_id long, start int"))
    place = F.struct("doc_id", "start")
    first = (strings.groupBy("string").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .filter("last > first").select("string", "first"))
    return (strings.join(first, "string").filter(place > F.col("first"))
            .select("doc_id", "start", F.lit(1).alias("strings")))


def piece_texts(docs: DataFrame, contested: DataFrame) -> DataFrame:
    """Texts of contested pieces: ``key, doc_id, start, text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, marks in zip(*(c.to_pylist() for c in batch.columns)):
                data, rows = text.encode(), []
                for m in marks:
                    start, n = m["start"], m["strings"]
                    rows.append((m["anchor"], start, data[start:start + n + LENGTH - 1]))
                key, start, part = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.int64()), pa.array([doc_id] * len(rows), pa.int64()),
                     pa.array(start, pa.int32()), pa.array(part, pa.binary())],
                    ["key", "doc_id", "start", "text"])

    return with_pieces(docs, contested).mapInArrow(
        cut, "key long, doc_id long, start int, text binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Runs of 100-byte strings that also start earlier: ``doc_id, start, strings``."""
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"),
                                                    F.coalesce("text", F.lit("")).alias("text"))
    found = cut_lineage(candidate_pieces(docs))
    first = found.groupBy("anchor", "content").agg(
        F.min("doc_id").alias("owner"), F.max("folded").alias("folded"))
    copies = (found.join(first.drop("folded"), ["anchor", "content"])
              .select(found["*"], (F.col("again") | (F.col("doc_id") > F.col("owner"))).alias("copy")))
    several = (first.groupBy("anchor")
               .agg(F.count(F.lit(1)).alias("n"), F.max("folded").alias("folded"))
               .filter("n > 1 or folded")
               .select("anchor", (F.col("n") > CROWD).alias("crowded")))
    contested = cut_lineage(copies.filter("not copy").join(several, "anchor")
                            .select("anchor", "doc_id", "start", "strings", "crowded"))
    crowded, contested = contested.filter("crowded"), contested.filter("not crowded")
    groups = max(1, -(-contested.count() // GROUP_PIECES))
    shared = (piece_texts(docs, contested)
              .groupBy(F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group"))
              .applyInPandas(later_repeats, "doc_id long, start int, strings int"))
    if not crowded.isEmpty():
        shared = shared.union(crowded_repeats(docs, crowded))
    return copies.filter("copy").select("doc_id", "start", "strings").union(shared)


def cut_text(text: pa.Scalar, start: pa.Scalar | None, strings: pa.Scalar | None) -> tuple:
    """Size, bytes removed, runs removed, digest and rest of a text without the marked strings."""
    data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
    kept, spans = data.tobytes(), 0
    if start is not None and start.is_valid:
        low, n = start.values.to_numpy(), strings.values.to_numpy()
        edge = np.bincount(low, minlength=len(data) + 1) \
            - np.bincount(low + n + LENGTH - 1, minlength=len(data) + 1)
        gone = np.cumsum(edge)[:-1] > 0
        kept = data[~gone].tobytes()
        spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every document.

    ``kept`` holds the remaining bytes; a cut may fall inside a character.
    """
    docs = docs.select("doc_id", "text")
    marks = cut_lineage(
        repeated_spans(docs).groupBy("doc_id")
        .agg(F.collect_list("start").alias("start"), F.collect_list("strings").alias("strings")))
    marked = docs.sparkSession.sparkContext.broadcast(id_bitmap(marks))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def may_be_cut(batches: Iterator[pa.RecordBatch], wanted: bool = True) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            hit = has_bit(marked.value, batch.column(2).to_numpy()) == wanted
            yield batch.select([0, 1]).filter(pa.array(hit))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            runs = batch.columns[2:] or [repeat(None), repeat(None)]
            rows = [cut_text(*row) for row in zip(batch.column(1), *runs)]
            columns = list(zip(*rows)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut(may_be_cut(batches, wanted=False))

    out = (f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
           "kept binary")
    tagged = docs.select("doc_id", "text", id_bit("doc_id").alias("bit"))
    return (tagged.mapInArrow(may_be_cut, f"doc_id {kind}, text string").join(marks, "doc_id", "left")
            .select("doc_id", "text", "start", "strings").mapInArrow(cut, out)
            .union(tagged.mapInArrow(whole, out)))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of every document."""
    return remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet")).drop("kept")
