"""Monthly snowfall grid stored in long form (valid_time, latitude, longitude, sf)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alpenglow.functions.columns import is_missing


def grid_axis_profile(grid: DataFrame) -> DataFrame:
    """One row: rows, distinct axis values and cells, time span, repeats and missing values.

    All counts come from one aggregate; distinct counts use Spark's exact two-phase
    distinct aggregation.
    """
    base = grid.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("valid_time").alias("n_times"),
        F.count_distinct("latitude").alias("n_latitudes"),
        F.count_distinct("longitude").alias("n_longitudes"),
        F.count_distinct("latitude", "longitude").alias("n_cells"),
        F.min("valid_time").alias("first_time"),
        F.max("valid_time").alias("last_time"),
        F.count_distinct("valid_time", "latitude", "longitude").alias("_n_keys"),
        F.count_if(is_missing("sf")).alias("n_missing"))
    return base.select("n_rows", "n_times", "n_latitudes", "n_longitudes", "n_cells",
                       "first_time", "last_time",
                       (F.col("n_rows") - F.col("_n_keys")).alias("n_repeated"), "n_missing")
