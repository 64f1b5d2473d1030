"""Entity roll-ups and descriptive statistics of the panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alpenglow.functions.columns import correlation, flag, log10_clipped, round_half_even
from alpenglow.operators.ordering import exact_quantiles


def _first_non_null(c: str, order):
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))


def entity_feature_summary(master: DataFrame, key: str = "noc_code") -> DataFrame:
    """One row per committee: summed medals, mean snowfall, GDP and population, editions,
    first labels by (year, country); committees missing a mean are dropped."""
    order = F.struct("year", "country")
    agg = master.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("total_medals").cast("bigint").alias("total_medals"),
        F.avg("snowfall_mean_gridcell").alias("avg_snowfall"),
        F.avg("gdp").alias("avg_gdp"),
        F.avg(F.col("population").cast("double")).alias("avg_population"),
        F.count_distinct("year").alias("n_games"),
        _first_non_null("country", order).alias("country_name"),
        _first_non_null("team_name", order).alias("team_name"))
    agg = agg.filter(F.col("avg_snowfall").isNotNull() & F.col("avg_gdp").isNotNull()
                     & F.col("avg_population").isNotNull())
    return agg.select(
        F.col(key).alias("node_id"), "total_medals", "avg_snowfall", "avg_gdp", "avg_population",
        "n_games", "country_name", "team_name",
        flag(F.col("total_medals") > 0).alias("won_any"),
        log10_clipped("avg_gdp").alias("log_gdp"),
        log10_clipped("avg_population").alias("log_population"))


def country_map_summary(master: DataFrame) -> DataFrame:
    """Per-country roll-up for the map, with display fills and half-to-even rounding."""
    order = F.struct("year", "country")
    agg = master.groupBy("country").agg(
        _first_non_null("team_name", order).alias("_name"),
        _first_non_null("noc_code", order).alias("noc_code"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("total_medals", "gold", "silver", "bronze")],
        F.count_distinct("year").alias("editions_attended"),
        F.avg("snowfall_mean_gridcell").alias("_snow_mm"),
        F.sum("snowfall_total").alias("_snow_total"),
        F.avg("gdp").alias("gdp_mean"),
        F.avg(F.col("population").cast("double")).alias("population_mean"),
        F.avg("medals_per_million").alias("_mpm"))
    return agg.select(
        "country", F.coalesce("_name", "country").alias("country_name"), "noc_code",
        "total_medals", "gold", "silver", "bronze", "editions_attended",
        round_half_even(F.coalesce("_snow_mm", F.lit(0.0)), 2).alias("snowfall_mm_mean"),
        round_half_even(F.coalesce("_snow_total", F.lit(0.0)), 2).alias("snowfall_total_sum"),
        "gdp_mean", "population_mean",
        round_half_even(F.coalesce("_mpm", F.lit(0.0)), 3).alias("medals_per_million"),
        round_half_even(F.col("gdp_mean") / F.lit(1e9), 1).alias("gdp_billions"),
        round_half_even(F.col("population_mean") / F.lit(1e6), 2).alias("population_millions"))


def overdispersion_check(frame: DataFrame, count: str = "total_medals",
                         threshold: float = 2.0) -> DataFrame:
    """Sample variance over mean of a count; flagged above ``threshold``."""
    c = F.col(count).cast("double")
    agg = frame.agg(F.count(c).alias("n"), F.avg(c).alias("mean"), F.var_samp(c).alias("variance"))
    ratio = F.when(F.col("mean") != 0, F.col("variance") / F.col("mean"))
    return agg.select("n", "mean", "variance", ratio.alias("ratio"),
                      (ratio > threshold).alias("overdispersed"))


def distribution_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample stddev, min, linear quartiles and max per column, nulls skipped."""
    parts = []
    for c in columns:
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        parts.append(df.agg(
            F.lit(c).alias("variable"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"), F.max(x).alias("max"))
            .crossJoin(exact_quantiles(df, x, [0.25, 0.5, 0.75])))
    q = F.col("quantiles")
    return reduce(DataFrame.unionByName, parts).select(
        "variable", "count", "mean", "stddev", "min", q[0].alias("q1"), q[1].alias("median"),
        q[2].alias("q3"), "max")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, diagonal included, in one aggregate.

    NULL when either variable is constant.
    """
    pairs = [(a, b) for a in columns for b in columns]
    sds = {c: F.stddev_pop(F.col(c).cast("double")) for c in columns}
    exprs = []
    for i, (a, b) in enumerate(pairs):
        r = correlation(a, b)
        if a == b:
            r = F.when(sds[a] > 0, F.lit(1.0))
        exprs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                              r.alias("corr")).alias(f"_p{i}"))
    agg = df.agg(*exprs)
    return agg.select(F.explode(F.array(*[F.col(f"_p{i}") for i in range(len(pairs))]))
                      .alias("_c")).select("_c.*")


def quartile_comparison(frame: DataFrame, value: str = "snowfall") -> DataFrame:
    """Rows, mean medals, winner share and value range per quartile of ``value``.

    The three cut points are exact linear-interpolation quantiles.
    """
    cuts = exact_quantiles(frame, F.col(value), [0.25, 0.5, 0.75]).withColumnRenamed("quantiles", "_q")
    v = F.col(value)
    q = F.col("_q")
    quartile = (F.when(v <= q[0], 1).when(v <= q[1], 2).when(v <= q[2], 3).otherwise(4))
    tagged = frame.crossJoin(cuts).withColumn("quartile", quartile.cast("int"))
    return tagged.groupBy("quartile").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("total_medals").cast("double")).alias("mean_medals"),
        F.avg(F.col("won_any_medal").cast("double")).alias("share_winning"),
        F.min(v).alias("snowfall_min"), F.max(v).alias("snowfall_max"))
