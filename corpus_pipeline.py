"""Clean a document table for training: filter, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, root)``, where ``root`` holds the ``labels`` and ``benchmark``
tables, and returns the documents that stay with all their columns; the last adds their piece ids.
``run`` stores each stage's result under ``spark.checkpoint.dir`` and reads it back for the next.
Documents without an id cannot be told apart and always stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alpenglow.llm.decontamination import benchmark_overlap
from alpenglow.llm.exact_dedup import exact_duplicates
from alpenglow.llm.quality import score_quality
from alpenglow.llm.similarity_join import similarity_components
from alpenglow.llm.subword import default_model, encode_pieces
from alpenglow.runtime import cut_lineage


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rejected ids; they are stored first, so the planner knows how many there are."""
    return docs.join(cut_lineage(rejected.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules, learnt from all labelled ones, reject."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return without(docs, score_quality(docs, labels, F.lit(True)).filter("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the largest id among those of equal text."""
    return without(docs, exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id among those linked by shared word runs."""
    return without(docs, similarity_components(docs).filter("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return without(docs, benchmark_overlap(docs, benchmark).filter("contaminated"))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the piece ids of every text."""
    return encode_pieces(docs, default_model())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("piece_encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs
