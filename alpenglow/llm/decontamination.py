"""Benchmark passages in training text, found by spaced seeds.

A seed looks at fixed positions of a short window and ignores the others, so a passage with
substituted words still shares seeds with its source: the masks are chosen so that every way to
change up to a fifth of 12 to 20 aligned words leaves at least one seed intact.  The benchmark is taken in blocks of
bounded size; each block's seed table travels to the tasks, every document is read once per
block, and each seed hit is verified by comparing words around it at the same offset.

A document is contaminated when ``WINDOW`` aligned words (or the whole item, if shorter) agree
with an item in at least 80 %.  Items of fewer than twelve words are matched as one exact run.
Null or empty texts and items match nothing, repeated items are one, and an empty benchmark
leaves every document clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alpenglow.llm.words import blocks, mix, words

MASKS = ("1010100111", "1111011", "11000010111")
SPAN = 12
WINDOW = 20
AGREEMENT = 0.8
BLOCK_CHARS = 16_000_000
WEIGHTS = mix(np.arange(1, 1 + SPAN * len(MASKS), dtype=np.uint64)).reshape(len(MASKS), SPAN) \
    | np.uint64(1)
FILTER_BITS = 23


def seed_hashes(words_: np.ndarray, mask: int) -> np.ndarray:
    """Hash of the selected positions of every window as long as the mask."""
    n = max(0, len(words_) - len(MASKS[mask]) + 1)
    value = np.full(n, mask + 1, np.uint64)
    for i, used in enumerate(MASKS[mask]):
        if used == "1":
            value += words_[i:n + i] * WEIGHTS[mask, i]
    return mix(value)


class SeedIndex:
    """Seeds of one block of benchmark items, with the items' word hashes for verification."""

    def __init__(self, texts: list[str]) -> None:
        found = [words(b) for b in blocks(pa.array(texts, pa.string()))]
        counts = np.concatenate([w.count for w in found]) if found else np.zeros(0, np.int64)
        self.words = np.concatenate([w.hash for w in found]) if found else np.zeros(0, np.uint64)
        self.bounds = np.r_[0, np.cumsum(counts)]
        owner = np.repeat(np.arange(len(counts)), counts)
        seeds, places = [], []
        for mask in range(len(MASKS)):
            value = seed_hashes(self.words, mask)
            inside = np.flatnonzero((owner[:len(value)] == owner[len(owner) - len(value):])
                                    & (counts[owner[:len(value)]] >= SPAN))
            seeds.append(value[inside])
            places.append(inside)
        order = np.argsort(np.concatenate(seeds), kind="stable")
        self.seeds, self.places = np.concatenate(seeds)[order], np.concatenate(places)[order]
        self.owner = owner
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.seeds >> np.uint64(64 - FILTER_BITS)] = True
        self.short: dict[int, dict[int, int]] = {}
        for item in np.flatnonzero((counts > 0) & (counts < SPAN)):
            run = self.words[self.bounds[item]:self.bounds[item + 1]]
            self.short.setdefault(len(run), {})[int(run_hashes(run, len(run))[0])] = int(item)

    def hits(self, text: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of (place in ``text``, place in the items' words) that share a seed.

        ``owner`` tells the text of every word; a seed lies within one text.
        """
        here, there = [], []
        for mask in range(len(MASKS)):
            value = seed_hashes(text, mask)
            maybe = np.flatnonzero(self.filter[value >> np.uint64(64 - FILTER_BITS)]
                                   & (owner[:len(value)] == owner[len(owner) - len(value):]))
            low = np.searchsorted(self.seeds, value[maybe], "left")
            size = np.searchsorted(self.seeds, value[maybe], "right") - low
            start = np.repeat(low - np.r_[0, np.cumsum(size)[:-1]], size) if len(low) else low
            here.append(np.repeat(maybe, size))
            there.append(self.places[start + np.arange(size.sum())])
        return np.concatenate(here), np.concatenate(there)


def run_hashes(words_: np.ndarray, width: int) -> np.ndarray:
    n = max(0, len(words_) - width + 1)
    value = np.full(n, width, np.uint64)
    for i in range(width):
        value += words_[i:n + i] * WEIGHTS[0, i]
    return mix(value)


def best_agreement(index: SeedIndex, text: np.ndarray, here: int, there: int) -> float:
    """Best share of equal words in any window of the alignment that a hit proposes."""
    item = index.owner[there]
    low, high = index.bounds[item], index.bounds[item + 1]
    left, right = min(here, there - low), min(len(text) - here, high - there)
    same = text[here - left:here + right] == index.words[there - left:there + right]
    width = min(WINDOW, high - low)
    if len(same) < width:
        return 0.0
    sums = np.r_[0, np.cumsum(same)]
    return float((sums[width:] - sums[:-width]).max() / width)


def matched_items(index: SeedIndex, block_words: np.ndarray, count: np.ndarray) -> dict[int, dict[int, float]]:
    """For each text of a block, the items it overlaps and the share of equal words."""
    out: dict[int, dict[int, float]] = {}
    bounds = np.r_[0, np.cumsum(count)]
    owner = np.repeat(np.arange(len(count)), count)
    here, there = index.hits(block_words, owner)
    aligned = np.unique(np.column_stack([owner[here], here - there, here]), axis=0)
    there_of = aligned[:, 2] - aligned[:, 1]
    items = index.owner[there_of]
    _, first = np.unique(np.column_stack([aligned[:, 0], aligned[:, 1], items]), axis=0,
                         return_index=True)
    for text, at, place, item in zip(aligned[first, 0], aligned[first, 2], there_of[first],
                                     items[first]):
        low = bounds[text]
        share = best_agreement(index, block_words[low:bounds[text + 1]], at - low, place)
        if share >= AGREEMENT:
            found = out.setdefault(int(text), {})
            found[int(item)] = max(share, found.get(int(item), 0))
    for width, runs in index.short.items():
        value = run_hashes(block_words, width)
        for at in np.flatnonzero(np.isin(value, np.array(list(runs), np.uint64))):
            if owner[at] == owner[at + width - 1]:
                out.setdefault(int(owner[at]), {})[runs[int(value[at])]] = 1.0
    return out


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list]]:
    """Yield the distinct items in blocks of at most about ``BLOCK_CHARS`` characters."""
    items = (benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(text).alias("text"))
             .filter("text is not null").groupBy("text").agg(F.min("item").alias("item")))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-size // BLOCK_CHARS)
    for k in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == k).collect()
        yield [r["item"] for r in rows], [r["text"] for r in rows]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                      text: str = "text", item_id: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """Return ``doc_id, contaminated, items, overlap`` for every document.

    ``items`` lists the matching benchmark ids in order, ``overlap`` is the best share of equal
    words (0 where nothing matches).
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, items array<long>, overlap double"
    parts = []
    for ids, texts in benchmark_blocks(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast((ids, SeedIndex(texts)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, index = shared.value
            for batch in batches:
                items, overlap = [], []
                for block in blocks(batch.column(1)):
                    found = words(block)
                    matched = matched_items(index, found.hash, found.count)
                    for i in range(len(found.count)):
                        hit = matched.get(i, {})
                        items.append(sorted(ids[j] for j in hit if ids[j] is not None))
                        overlap.append(max(hit.values(), default=0.0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(items, pa.list_(pa.int64())),
                     pa.array(overlap, pa.float64())], ["doc_id", "items", "overlap"])

        parts.append(docs.select(doc_id, text).mapInArrow(search, schema))
    if not parts:
        found = docs.select(F.col(doc_id).alias("doc_id"),
                            F.array().cast("array<long>").alias("items"), F.lit(0.0).alias("overlap"))
    else:
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
        if len(parts) > 1:
            found = found.groupBy("doc_id").agg(
                F.array_sort(F.flatten(F.collect_list("items"))).alias("items"),
                F.max("overlap").alias("overlap"))
    return found.select("doc_id", (F.col("overlap") > 0).alias("contaminated"), "items", "overlap")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of every document."""
    return benchmark_overlap(spark.read.parquet(f"{root}/documents.parquet"),
                             spark.read.parquet(f"{root}/benchmark.parquet"))
