"""Exact Jaccard similarity join of documents over word n-grams, up to connected components.

Each document is the set of its distinct word n-grams; equal sets are one.  Sets are ordered by a
global rarity of their n-grams, and two similar sets must share at least ``SHARED`` of their first
few, so an index over those prefixes proposes all pairs.  Set relations then save most of the work:

* Answers are derived from a similar set.  Every set is compared first with the leader of the
  index lists it shares most of, if these are a quarter of its lists or more; once the two are linked, the set's component is that of its
  leader and no pair inside a component is compared again.
* Index lists are skipped in blocks.  Lists whose sets are all in one component drop out whole;
  the others are cut into blocks by set size, blocks of incompatible size never meet, and the
  positions in the two sets bound the overlap before any comparison.
* Long lists are filtered by sketch.  A set's sketch has one bit per hash slot, set if the slot
  holds an odd number of its n-grams, so the bits in which two sketches differ never outnumber the
  n-grams in which the sets do.  Edited copies of one text that are too far apart go no further.

What remains is compared in full.  No list is capped and no link between different sets is lost.
Null and empty texts have the empty set and link with nothing; rows sharing an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alpenglow.llm.bitmaps import has_bit, id_bit, id_bitmap, sliced
from alpenglow.llm.components import connected_components
from alpenglow.llm.words import blocks, mix, shingles, words
from alpenglow.runtime import cut_lineage

RARITY_BITS = 17
RARITY_SLICES = 16
LEADER_SHARE = 4
SHARED = 4
MEMBER_BYTES = 6
LONG_LIST = 32
SKETCH = [f"sketch_{i}" for i in range(16)]


def document_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text of a column."""
    for block in blocks(column):
        found = words(block)
        value, text = shingles(found, width)
        bounds = np.searchsorted(text, np.arange(len(found.count) + 1))
        for low, high in zip(bounds[:-1], bounds[1:]):
            yield np.unique(value[low:high])


def packed(members: np.ndarray) -> bytes:
    """The upper ``MEMBER_BYTES`` bytes of every hash of a sorted set."""
    return members.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :MEMBER_BYTES].tobytes()


def unpacked(data: pa.Buffer) -> np.ndarray:
    """The hashes behind :func:`packed`, lower bytes zero."""
    parts = np.frombuffer(data, np.uint8).reshape(-1, MEMBER_BYTES)
    out = np.zeros((len(parts), 8), np.uint8)
    out[:, :MEMBER_BYTES] = parts
    return out.view(">u8").ravel().astype(np.uint64)


def set_key(members: np.ndarray) -> int:
    """A 64-bit name for a set."""
    return int(mix(members).sum(dtype=np.uint64).view(np.int64))


def parity_sketch(members: np.ndarray) -> np.ndarray:
    """Whether each hash slot holds an odd number of members, as one 64-bit word per sketch column."""
    slots = 64 * len(SKETCH)
    odd = np.bincount((members % np.uint64(slots)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def set_summary(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_key`` and the sketch columns for every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_key(s), *parity_sketch(s)) for s in document_sets(batch.column(1), width)]
            found = np.array(sets, np.int64).reshape(-1, len(names) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x) for x in found.T.copy())], names)

    names = ["doc_id", "n_shingles", "set_key", *SKETCH]
    return docs.mapInArrow(measure, ", ".join([f"doc_id {kind}", *(f"{n} long" for n in names[1:])]))


def rarity_table(docs: DataFrame, width: int) -> np.ndarray:
    """How often n-grams occur, counted over all documents in a hashed table of fixed size."""
    part = (1 << RARITY_BITS) // RARITY_SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for members in document_sets(batch.column(0), width):
                np.add.at(total, members >> np.uint64(64 - RARITY_BITS), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(RARITY_SLICES), pa.int32()),
             pa.array([total[i * part:(i + 1) * part].tobytes() for i in range(RARITY_SLICES)])],
            ["slice", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in group["counts"])
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "counts": [total.tobytes()]})

    kind = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, kind).groupBy("slice").applyInPandas(add, kind).collect()
    out = np.zeros((RARITY_SLICES, part), np.int64)
    for row in rows:
        out[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return out.ravel()


def prefix_index(docs: DataFrame, width: int, percent: int, rarity: np.ndarray) -> DataFrame:
    """Index entries ``token, set_key, size, place`` for the rarest n-grams of every set."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in sliced(batches):
            token, key, size, place = [], [], [], []
            for members in document_sets(batch.column(0), width):
                name = set_key(members)
                if not len(members) or name in seen:
                    continue
                seen.add(name)
                n = len(members)
                take = min(n, n - -(-percent * n // 100) + SHARED)
                order = np.lexsort((members, shared.value[members >> np.uint64(64 - RARITY_BITS)]))
                token.append(members[order[:take]].view(np.int64))
                key.append(np.full(take, name))
                size.append(np.full(take, n, np.int32))
                place.append(np.arange(take, dtype=np.int32))
            if token:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (token, key, size, place)],
                    ["token", "set_key", "size", "place"])

    return docs.select("text").mapInArrow(index, "token long, set_key long, size int, place int")


def sets_of(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``doc_id, members, is_a, is_b`` for the documents on either side of the pairs."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = docs.sparkSession.sparkContext.broadcast((id_bitmap(pairs, "a"), id_bitmap(pairs, "b")))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            bit = batch.column(2).to_numpy()
            is_a, is_b = (has_bit(bitmap, bit) for bitmap in wanted.value)
            hit = is_a | is_b
            batch = batch.filter(pa.array(hit))
            members = [packed(s) for s in document_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(members, pa.binary()), pa.array(is_a[hit]),
                 pa.array(is_b[hit])], ["doc_id", "members", "is_a", "is_b"])

    return docs.select("doc_id", "text", id_bit("doc_id").alias("bit")).mapInArrow(
        emit, f"doc_id {kind}, members binary, is_a boolean, is_b boolean")


def similar_pairs(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep the pairs ``a, b`` of document ids whose sets are similar enough."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = sets_of(docs, pairs, width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3)):
                x, y = unpacked(one.as_buffer()), unpacked(two.as_buffer())
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = sets.filter("is_a").select(F.col("doc_id").alias("a"), F.col("members").alias("one"))
    right = sets.filter("is_b").select(F.col("doc_id").alias("b"), F.col("members").alias("two"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "one", "two")
            .mapInArrow(compare, f"a {kind}, b {kind}"))


def similarity_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id``; the component is the smallest id reachable.
    """
    docs = docs.select("doc_id", "text")
    members = cut_lineage(set_summary(docs, width))
    named = (members.filter("n_shingles > 0 and doc_id is not null")
             .groupBy("set_key").agg(F.min("doc_id").alias("first_id"),
                                     F.max("n_shingles").alias("n_set"),
                                     *(F.max(c).alias(c) for c in SKETCH)))
    named = cut_lineage(named)
    sketches, named = named.select("set_key", *SKETCH), named.drop(*SKETCH)
    members = members.drop(*SKETCH)
    index = prefix_index(docs, width, percent, rarity_table(docs, width))
    one_list = Window.partitionBy("token")
    lists = (index.withColumn("leader", F.min("set_key").over(one_list))
             .withColumn("last", F.max("set_key").over(one_list)).filter("leader < last").drop("last"))
    entries = cut_lineage(lists.distinct()
                          .join(named.drop("n_set"), "set_key")
                          .join(named.select(F.col("set_key").alias("leader"),
                                             F.col("first_id").alias("leader_id"),
                                             F.col("n_set").alias("leader_size")), "leader")
                          .drop("leader"))
    alike = 100 * F.least("size", "leader_size") >= percent * F.greatest("size", "leader_size")
    votes = (entries.filter((F.col("first_id") != F.col("leader_id")) & alike)
             .groupBy("first_id", "leader_id")
             .agg(F.count(F.lit(1)).alias("count"), F.max("size").alias("size"))
             .filter((100 - percent) * F.col("size") < 100 * LEADER_SHARE * F.col("count"))
             .groupBy("first_id").agg(F.max_by("leader_id", "count").alias("b")))
    near = cut_lineage(similar_pairs(docs, votes.select(F.col("first_id").alias("a"), "b"),
                                     width, percent))
    rooted = connected_components(near)
    rest = remaining_pairs(entries, rooted, sketches, percent)
    links = similar_pairs(docs, rest, width, percent)
    roots = connected_components(rooted.select(F.col("node").alias("a"), F.col("root").alias("b"))
                                 .union(links))
    return (members.join(named.drop("n_set"), "set_key", "left")
            .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce(
                "root", "first_id")).otherwise(F.col("doc_id")).alias("component_id")))


def remaining_pairs(entries: DataFrame, rooted: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs from lists that still hold several components, each pair once."""
    placed = (entries.join(rooted.withColumnRenamed("node", "first_id"), "first_id", "left")
              .withColumn("root", F.coalesce("root", "first_id")))
    mixed = placed.groupBy("token").agg(F.min("root").alias("main"), F.max("root").alias("other"),
                                        (F.count(F.lit(1)) > LONG_LIST).alias("long")) \
        .filter("main < other").select("token", "main", "long")
    block = F.floor(F.log("size") / float(np.log(100 / percent)) + 1e-9)
    placed = cut_lineage(placed.join(mixed, "token").withColumn("block", block)
                         .select("token", "set_key", "first_id", "size", "place", "root", "main", "block", "long"))
    short = pairs_of_short_lists(placed.filter("not long").drop("set_key"), percent)
    return cut_lineage(short.union(pairs_of_long_lists(placed.filter("long"), sketches, percent)).distinct())


def meeting(placed: DataFrame, percent: int, further: Column) -> DataFrame:
    """Join the entries ``x`` and ``y`` of each list whose sizes and places allow enough overlap."""
    one = placed.filter("root <> main").alias("x")
    two = placed.withColumn("block", F.explode(F.array(*(F.col("block") + i for i in (-1, 0, 1))))) \
        .alias("y")
    overlap = F.least("x.place", "y.place") + 1 + rest_after()
    fits = ((F.col("x.root") != F.col("y.root"))
            & ((F.col("y.root") == F.col("y.main")) | (F.col("x.first_id") < F.col("y.first_id")))
            & ((100 + percent) * overlap >= percent * (F.col("x.size") + F.col("y.size"))))
    return one.join(two, (F.col("x.token") == F.col("y.token")) & (F.col("x.block") == F.col("y.block"))
                    & fits & further)


def rest_after() -> Column:
    """How many n-grams two sets can share after a common entry."""
    return F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) - 1


def pair_ids() -> list[Column]:
    return [F.greatest("x.first_id", "y.first_id").alias("a"), F.least("x.first_id", "y.first_id").alias("b")]


def pairs_of_short_lists(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs that share enough entries of short lists; one in a long list too may be missing.

    Two sets share no more than their common entries plus what follows the last of these in the
    shorter rest.  Edited copies differ in their rarest n-grams, so this settles most of them.
    """
    return (meeting(placed, percent, F.lit(True))
            .select(*pair_ids(), F.greatest("x.size", "y.size").alias("size"),
                    (F.col("x.size") + F.col("y.size")).alias("total"), rest_after().alias("left"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size"),
                                   F.max("total").alias("total"), F.min("left").alias("left"))
            .filter((100 + percent) * (F.col("n") + F.col("left")) >= percent * F.col("total"))
            .filter(F.col("n") >= F.least(F.lit(SHARED), F.ceil(F.col("size") * percent / 100)))
            .select("a", "b"))


def pairs_of_long_lists(placed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a long list and whose sketches are close enough, from the first such list."""
    lists = placed.groupBy("set_key").agg(F.collect_set("token").alias("tokens"))
    placed = placed.join(lists.join(sketches, "set_key"), "set_key")
    apart = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in SKETCH)
    close = (100 + percent) * apart <= (100 - percent) * (F.col("x.size") + F.col("y.size"))
    first = F.array_min(F.array_intersect("x.tokens", "y.tokens")) == F.col("x.token")
    return meeting(placed, percent, close & first).select(*pair_ids())


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word runs."""
    return similarity_components(spark.read.parquet(f"{root}/documents.parquet"), 4, 85)
