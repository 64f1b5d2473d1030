"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alpenglow.runtime import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every linked node but the roots; a root is its smallest node.

    ``links`` has columns ``a`` and ``b``.  Every round hangs the larger neighbours of a node on
    its smallest one, then the smaller ones; the number of rounds grows with the logarithm of the
    component size, and each round is stored, so a lost executor repeats one round at most.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                             F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = cut_lineage(tidy(links))
    seen = state(stars)
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b"))
        large = cut_lineage(tidy(large))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("low").alias("b"))
        stars = cut_lineage(tidy(small))
        now = state(stars)
        if now == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
