"""Data-quality reports: null counts, nulls by entity, panel profile, filter attrition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alpenglow.functions.columns import is_finite


def _null_test(df: DataFrame, c: str):
    dt = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_value_report(df: DataFrame) -> DataFrame:
    """Null count and percent per column, only for columns with at least one null (NaN
    counts as null).  One aggregate over the table, then an unpivot."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_null_test(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    long = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("_c"))
    return (long.select("_c.column_name", "_c.null_count",
                        (F.lit(100.0) * F.col("_c.null_count") / F.col("_rows"))
                        .alias("null_percent"))
            .filter(F.col("null_count") > 0))


def missing_by_entity(df: DataFrame, columns: list[str], entity: str = "country") -> DataFrame:
    """Per column: null rows, their percent and the sorted distinct entities affected.

    The entity lists are bounded by the number of entities, not by the rows.
    """
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.struct(F.count_if(_null_test(df, c)).alias("n"),
                 F.array_sort(F.collect_set(F.when(_null_test(df, c), F.col(entity))))
                 .alias("e")).alias(f"_s{i}")
        for i, c in enumerate(columns)])
    long = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_s{i}.n").alias("null_rows"),
                 F.col(f"_s{i}.e").alias("countries"))
        for i, c in enumerate(columns)])).alias("_c"))
    return (long.select("_c.column_name", "_c.null_rows",
                        (F.lit(100.0) * F.col("_c.null_rows") / F.col("_rows"))
                        .alias("null_percent"), "_c.countries")
            .filter(F.col("null_rows") > 0))


def complete_condition(df: DataFrame, columns: list[str]) -> Column:
    """True when the listed columns are all non-null and, for numbers, finite."""
    cond = F.lit(True)
    for c in columns:
        dt = df.schema[c].dataType
        if isinstance(dt, T.NumericType):
            cond = cond & is_finite(c)
        else:
            cond = cond & F.col(c).isNotNull()
    return cond


def complete_cases(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose listed columns are all non-null and, for numbers, finite."""
    return df.filter(complete_condition(df, columns))


def panel_profile(master: DataFrame, complete: Column) -> DataFrame:
    """One-row profile of a (country, year) panel; ``complete`` marks modelling rows."""
    m = master.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("country").alias("n_countries"),
        F.count_distinct("year").alias("n_years"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_if(F.col("total_medals") == 0).alias("zero_medal_rows"),
        F.count_if(complete).alias("_k"),
        F.count_distinct(F.when(F.col("total_medals") > 0, F.col("country")))
        .alias("countries_with_medal"))
    return m.select("n_rows", "n_countries", "n_years", "first_year", "last_year",
                    "zero_medal_rows",
                    F.try_divide(F.col("_k").cast("double"), F.col("n_rows")).alias("complete_share"),
                    "countries_with_medal")
