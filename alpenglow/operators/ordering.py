"""Order statistics without a task that holds or sorts everything.

Distinct values are counted first and dealt by range over partitions.  Sums over all smaller values
then need the totals of earlier partitions (one row each) and a window inside each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alpenglow.runtime import cut_lineage


def by_range(df: DataFrame, order: Column) -> DataFrame:
    """Store the rows in ranges of ``order``; ``_part`` numbers the ranges."""
    return cut_lineage(df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()))


def running_totals(ranged: DataFrame, order: Column, measures: dict[str, str]) -> DataFrame:
    """Add, for each ``{new: column}``, the sum of a column up to and with each row."""
    parts = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_{new}") for new, c in measures.items()])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    parts = parts.select("_part", *[F.coalesce(F.sum(f"_{new}").over(earlier), F.lit(0)).alias(f"_{new}")
                                    for new in measures])
    inside = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(parts, "_part")
    return joined.select(*ranged.columns, *[(F.col(f"_{new}") + F.sum(c).over(inside)).alias(new)
                                            for new, c in measures.items()])


def exact_quantiles(df: DataFrame, value: Column, shares: list[float]) -> DataFrame:
    """One row with ``quantiles``, interpolated between neighbouring values; NULL without values.

    Nulls and NaN don't count.
    """
    number = value.cast("double")
    counted = df.select(number.alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x")).groupBy("x").agg(
        F.count(F.lit(1)).alias("n"))
    placed = running_totals(by_range(counted, F.col("x")), F.col("x"), {"upto": "n"})
    total = placed.agg(F.sum("n").alias("total"))
    exprs = []
    for i, share in enumerate(shares):
        place = (F.col("total") - 1) * F.lit(float(share))
        exprs += [F.min(F.when(F.col("upto") > F.floor(place), F.col("x"))).alias(f"low{i}"),
                  F.min(F.when(F.col("upto") > F.ceil(place), F.col("x"))).alias(f"high{i}"),
                  F.first(place - F.floor(place)).alias(f"part{i}")]
    found = placed.crossJoin(total).agg(*exprs)
    return found.select(F.when(F.col("low0").isNotNull(), F.array(*[
        (1 - F.col(f"part{i}")) * F.col(f"low{i}") + F.col(f"part{i}") * F.col(f"high{i}")
        for i in range(len(shares))])).alias("quantiles"))
