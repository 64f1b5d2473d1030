"""Repeated passages removed sentence by sentence.

From every sentence a span starts that takes in the following sentences until it holds at least
two sentences and ``MIN_WORDS`` words, and at every sentence such a span ends, so that a passage is
covered up to both its edges.  A sentence of ``LONG_SENTENCE`` words is a span of its own.  Span hashes are joined over the whole corpus; a span
whose first occurrence (smallest id, then position) lies elsewhere marks its sentences as
covered, and covered sentences are cut from the text.  Case and spacing do not matter.

A sentence ends after ``.``, ``!`` or ``?`` before white space, or at a line end.  Null and empty
texts have no sentences and stay empty; an empty table gives no rows.  Rows that share an id are
treated as one document and cover only each other's later repeats inside a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alpenglow.llm.words import Block, Words, blocks, mix, powers, words

MIN_WORDS = 16
LONG_SENTENCE = 50
STOPS = np.isin(np.arange(256), list(b".!?"))


def sentence_starts(block: Block, found: Words) -> np.ndarray:
    """Indices of the words that open a sentence, in text order."""
    n = len(found.hash)
    if not n:
        return np.zeros(0, np.int64)
    lines = np.r_[0, np.cumsum(block.data == 10)]
    opens = np.ones(n, bool)
    opens[1:] = (STOPS[block.data[found.end[:-1] - 1]] | (found.text[1:] != found.text[:-1])
                 | (lines[found.start[1:]] > lines[found.end[:-1]]))
    return np.flatnonzero(opens)


def spans(block: Block) -> tuple[np.ndarray, ...]:
    """Spans of a block: text, first sentence, sentence behind the last, hash; and sentence bounds.

    Sentence numbers count over the whole block; the bounds are byte offsets in it.
    """
    found = words(block)
    first = sentence_starts(block, found)
    if not len(first):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros((0, 2), np.int64))
    n, owner = len(first), found.text[first]
    word_end = np.r_[first[1:], len(found.hash)]
    sentence = np.arange(n)
    after = np.maximum(np.searchsorted(word_end, first + MIN_WORDS) + 1, sentence + 2)
    opening = np.flatnonzero(after <= np.searchsorted(owner, owner, side="right"))
    since = np.minimum(np.searchsorted(first, word_end - MIN_WORDS, side="right"), sentence) - 1
    closing = np.flatnonzero(since >= np.searchsorted(owner, owner))
    alone = np.flatnonzero(word_end - first >= LONG_SENTENCE)
    low, high = np.divmod(np.unique(np.r_[opening * (n + 1) + after[opening],
                                          since[closing] * (n + 1) + closing + 1,
                                          alone * (n + 1) + alone + 1]), n + 1)
    up, down = powers(len(found.hash) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(found.hash * up[:len(found.hash)], dtype=np.uint64)]
    value = mix((sums[word_end[high - 1]] - sums[first[low]]) * down[first[low]])
    text_end = block.bounds[owner + 1]
    starts = found.start[first]
    same_text = np.r_[owner[1:] == owner[:-1], False]
    ends = np.where(same_text, np.r_[starts[1:], 0], text_end)
    return owner[low], low, high, value, np.column_stack([starts, ends])


def span_table(docs: DataFrame) -> DataFrame:
    """All spans, the first of each hash per document: ``doc_id, span, first, last``.

    ``first`` and ``last`` number the sentences of the text from 0, ``last`` exclusive.  A later
    repeat inside the same text has ``repeat`` set.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                owner, first, last, value, _ = spans(block)
                if not len(owner):
                    continue
                order = np.lexsort((first, value, owner))
                repeat = np.zeros(len(owner), bool)
                repeat[order[1:]] = ((value[order][1:] == value[order][:-1])
                                     & (owner[order][1:] == owner[order][:-1]))
                found = words(block)
                opening = np.searchsorted(found.text[sentence_starts(block, found)], owner)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + block.first)),
                     pa.array(value.view(np.int64)), pa.array((first - opening).astype(np.int32)),
                     pa.array((last - opening).astype(np.int32)), pa.array(repeat)],
                    ["doc_id", "span", "first", "last", "repeat"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, span long, first int, last int, repeat boolean")


def cut_sentences(text: str, covered: list[tuple[int, int]]) -> tuple[str, int, int]:
    """Drop covered sentences; return what is left, the sentence count and the number dropped."""
    block = next(blocks(pa.array([text])))
    found = words(block)
    starts = found.start[sentence_starts(block, found)]
    ends = np.r_[starts[1:], len(block.data)][:len(starts)]
    drop = np.zeros(len(starts) + 1, int)
    for first, last in covered:
        drop[first] += 1
        drop[min(last, len(starts))] -= 1
    drop = np.cumsum(drop)[:-1] > 0
    if not drop.any():
        return text, len(starts), 0
    kept = b"".join(block.data[a:b].tobytes() for a, b in zip(starts[~drop], ends[~drop]))
    return kept.decode().strip(), len(starts), int(drop.sum())


def remove_repeated_sentences(docs: DataFrame) -> DataFrame:
    """Cut sentences that an earlier document, or the same text earlier on, already holds.

    Returns ``doc_id, text, n_sentences, n_removed`` with the shortened text.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    table = span_table(docs)
    shared = (table.groupBy("span").agg(F.min("doc_id").alias("owner"),
                                        F.max("doc_id").alias("other"))
              .filter("other > owner").select("span", "owner"))
    covered = (table.join(shared, "span", "left").filter("repeat or doc_id > owner")
               .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("covered")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [cut_sentences(t or "", [(c["first"], c["last"]) for c in marks or ()])
                    for t, marks in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            text, total, removed = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(text, pa.string()), pa.array(total, pa.int32()),
                 pa.array(removed, pa.int32())], ["doc_id", "text", "n_sentences", "n_removed"])

    return docs.join(covered, "doc_id", "left").mapInArrow(
        cut, f"doc_id {kind}, text string, n_sentences int, n_removed int")


def repeated_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the sentences that earlier ones already hold."""
    return remove_repeated_sentences(spark.read.parquet(f"{root}/documents.parquet"))
