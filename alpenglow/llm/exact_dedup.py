"""Exact duplicate documents by content-defined chunk recipes.

Texts are cut where their own content says so (a sentence or line end past a minimum length),
every distinct chunk gets a 128-bit identifier that is checked to belong to one chunk text
only, and a document becomes its ordered list of identifiers.  Two texts are equal exactly when
their lists are.  Chunk texts cross the network once, combined per task first; after that only
the short lists move, however long the documents are.

Null texts count as empty, empty texts equal each other, and an empty table gives no rows.
Rows that repeat an id and text belong to one group and share its ``kept`` flag.  Only the id
and text columns are read, so others may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alpenglow.runtime import cut_lineage

CHUNK_PATTERN = r"(?s).{1024,8191}?(?:[.!?]\s|\n)|.{1,8192}"


def content_chunks(text: Column) -> Column:
    """Cut a text at the first sentence or line end past 1,024 characters, at 8,192 at most."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def chunk_identifier(chunk: Column, seed: int, bits: int = 64) -> list[Column]:
    """Two hash words that name a chunk; fewer ``bits`` give weaker names."""
    return [F.shiftrightunsigned(F.xxhash64(F.lit(seed + i), chunk), 64 - bits) for i in (0, 1)]


def verified_seed(texts: DataFrame, bits: int = 64) -> int:
    """Find a hash seed under which no two different chunks share an identifier."""
    chunks = texts.select(F.explode(content_chunks(F.col("text"))).alias("chunk"))
    for seed in range(0, 1000, 2):
        first, second = chunk_identifier(F.col("chunk"), seed, bits)
        shared = (chunks.select(first.alias("a"), second.alias("b"), "chunk").distinct()
                  .groupBy("a", "b").count().filter("count > 1"))
        if shared.isEmpty():
            return seed
        bits = min(64, bits * 2)
    raise RuntimeError("no collision-free chunk identifiers found")


def chunk_recipes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  bits: int = 64) -> DataFrame:
    """Return ``doc_id, text_sha256, recipe`` per row: the ordered chunk identifiers."""
    texts = docs.select(F.col(doc_id).alias("doc_id"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    seed = verified_seed(texts, bits)
    return texts.select(
        "doc_id",
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.flatten(F.transform(content_chunks(F.col("text")),
                              lambda c: F.array(*chunk_identifier(c, seed)))).alias("recipe"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents of identical text; the largest id of a group stays.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    recipes = cut_lineage(chunk_recipes(docs, doc_id, text))
    groups = (recipes.groupBy("recipe")
              .agg(F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("size"))
              .filter("size > 1"))
    return recipes.join(groups, "recipe", "left").select(
        "doc_id",
        F.coalesce("last_id", "doc_id").alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("last_id", "doc_id")).alias("kept"),
        "text_sha256")


def identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate groups of the ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
