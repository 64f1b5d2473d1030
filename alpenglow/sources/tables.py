"""Explicit schemas of the raw input tables and a reader that applies them.

Each table is one Parquet dataset under a root folder, ``<root>/<name>.parquet``.
Reading with a declared schema keeps types stable and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from alpenglow.runtime import spread_small_scan

GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

SCHEMAS: dict[str, T.StructType] = {
    "athlete_entries": T.StructType([
        T.StructField("athlete_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("noc", T.StringType()),
        T.StructField("games", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sport", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("medal", T.StringType()),
    ]),
    "indicator_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "edition_pages": T.StructType([
        T.StructField("revision_id", T.LongType()),
        T.StructField("edition_year", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "snow_grid": T.StructType([
        T.StructField("valid_time", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("sf", T.DoubleType()),
    ]),
    "region_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("stored_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]),
    "country_shapes": T.StructType([
        T.StructField("feature_id", T.LongType()),
        T.StructField("iso_a3_eh", T.StringType()),
        T.StructField("iso_a3", T.StringType()),
        T.StructField("adm0_a3", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("geometry", GEOMETRY),
    ]),
    "noc_crosswalk": T.StructType([
        T.StructField("noc_code", T.StringType()),
        T.StructField("iso3", T.StringType()),
    ]),
    "team_aliases": T.StructType([
        T.StructField("alias", T.StringType()),
        T.StructField("noc_code", T.StringType()),
    ]),
}


# Tables whose rows are whole stored documents, parsed one row at a time.
BLOB_TABLES = ("indicator_pages", "edition_pages", "region_files")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Tables of large text blobs (stored pages) are parsed row by row, so a scan with fewer
    splits than cores is spread over all of them first.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if name in BLOB_TABLES:
        df = spread_small_scan(df)
    return df
