"""Choropleth preparation: outline attributes, class breaks and map classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alpenglow.functions.columns import round_half_even
from alpenglow.operators.ordering import exact_quantiles

BREAK_QUANTILES = (0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.92)
UPPER_PAD = 1e-6
NUMBER_FIELDS = ("total_medals", "gold", "silver", "bronze", "editions_attended",
                 "snowfall_mm_mean", "snowfall_total_sum", "gdp_billions",
                 "population_millions", "medals_per_million")


def outline_attributes(codes: DataFrame, summary: DataFrame) -> DataFrame:
    """Every outline with its country's map fields; missing numbers 0, code an em dash, the
    outline name when the country has none; ``snowfall_log`` = ln(1 + total snowfall)."""
    s = summary.select(F.col("country").alias("code"), F.col("country_name").alias("_cname"),
                       F.col("noc_code").alias("_noc"), *NUMBER_FIELDS)
    j = codes.join(s, "code", "left")
    filled = {c: F.coalesce(F.col(c), F.lit(0)) for c in NUMBER_FIELDS}
    out = j.select(
        "feature_id", "code", "patched",
        F.coalesce("_cname", "name").alias("country_name"),
        F.coalesce("_noc", F.lit("\u2014")).alias("noc_code"),
        *[filled[c].cast("bigint").alias(c)
          for c in ("total_medals", "gold", "silver", "bronze", "editions_attended")],
        *[filled[c].cast("double").alias(c)
          for c in ("snowfall_mm_mean", "snowfall_total_sum", "gdp_billions",
                    "population_millions", "medals_per_million")])
    return out.withColumn("snowfall_log", F.log1p("snowfall_total_sum"))


def class_breaks(values: DataFrame, column: str = "snowfall_log",
                 quantiles: tuple[float, ...] = BREAK_QUANTILES) -> DataFrame:
    """Break values: linear quantiles of the positive values rounded to 6 places (half to
    even), the overall minimum and the maximum + 1e-6, sorted without repeats.
    """
    x = F.col(column)
    bounds = values.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    agg = bounds.crossJoin(exact_quantiles(values, F.when(x > 0, x), list(quantiles)).withColumnRenamed(
        "quantiles", "_q"))
    qs = F.transform(F.coalesce("_q", F.array().cast("array<double>")),
                     lambda q: round_half_even(q, 6))
    allb = F.concat(qs, F.array(F.col("_lo"), F.col("_hi") + F.lit(UPPER_PAD)))
    breaks = F.array_sort(F.array_distinct(F.filter(allb, lambda b: b.isNotNull())))
    return agg.select(F.posexplode(breaks).alias("_p", "value")).select(
        (F.col("_p") + 1).cast("int").alias("position"), "value")


def assign_classes(attributes: DataFrame, breaks: DataFrame) -> DataFrame:
    """Left-closed bin index of ``snowfall_log`` for attended outlines, NULL otherwise.

    The breaks (a handful of values) are gathered into one array row and broadcast.
    """
    arr = breaks.agg(F.array_sort(F.collect_list("value")).alias("_breaks"))
    j = attributes.crossJoin(F.broadcast(arr))
    attended = F.col("editions_attended") > 0
    cls = F.size(F.filter(F.coalesce("_breaks", F.array().cast("array<double>")),
                          lambda b: b <= F.col("snowfall_log")))
    return j.select(
        "feature_id", "code", "patched", "country_name", "noc_code", "total_medals", "gold",
        "silver", "bronze", "editions_attended", "snowfall_mm_mean", "snowfall_total_sum",
        "gdp_billions", "population_millions", "medals_per_million", "snowfall_log",
        attended.alias("attended"), F.when(attended, cls).cast("int").alias("map_class"))
