"""Headed CSV files that keep every value: a sorted sink, a typed reader and a comparison.

Doubles are written so that they read back to the last bit.  A null is an empty field and an empty
text a quoted one; quotes are doubled, and backslashes and line breaks stand for themselves.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False}
# What an unquoted empty field is read as before it becomes null: a code point that is no character.
UNQUOTED_EMPTY = "﷐"
REJECTED = "_rejected_record"


class Loaded(NamedTuple):
    """Records that fit the schema; of the others their file, text and the fields understood."""

    rows: DataFrame
    rejected: DataFrame


def write_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Write CSV files sorted by ``order`` across all files in name order, each with the header."""
    df.orderBy(*order).write.options(**FORMAT, nullValue="", emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of :func:`write_csv` with declared types; a record that doesn't fit is an error."""
    return spark.read.schema(schema).options(
        **FORMAT, multiLine=True, nullValue=UNQUOTED_EMPTY, emptyValue="", mode="FAILFAST",
        maxCharsPerColumn=-1).csv(path)


def load_csv_dump(spark: SparkSession, path: str, schema: T.StructType, missing: str = "NA") -> Loaded:
    """Load published CSV files in which an empty field or exactly ``missing``, quoted or not, is null.

    A record with too few or too many fields, or with text where a number belongs, is set aside whole.
    """
    wide = T.StructType([*schema.fields, T.StructField(REJECTED, T.StringType())])
    records = spark.read.schema(wide).options(
        **FORMAT, multiLine=True, nullValue=missing, emptyValue=missing, mode="PERMISSIVE",
        columnNameOfCorruptRecord=REJECTED, columnPruning=False, maxCharsPerColumn=-1).csv(path)
    fits = F.col(REJECTED).isNull()
    return Loaded(records.filter(fits).drop(REJECTED),
                  records.filter(~fits).select(F.col("_metadata.file_path").alias("file"),
                                               F.col(REJECTED).alias("record"),
                                               F.struct(*schema.names).alias("understood")))


def column_differences(written: DataFrame, read: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per column (``column_name, different``) whose value changed, over the rows of both tables.

    A row that only one table has counts as different in every column.
    """
    others = [c for c in written.columns if c not in keys]
    sides = [df.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                       F.struct(*[F.col(c) for c in others]).alias(name))
             for df, name in ((written, "_old"), (read, "_new"))]
    same_key = reduce(lambda a, b: a & b, (sides[0][f"_k{i}"].eqNullSafe(sides[1][f"_k{i}"])
                                           for i in range(len(keys))))
    both = sides[0].join(sides[1], same_key, "full")
    alone = F.col("_old").isNull() | F.col("_new").isNull()
    changed = {c: alone | ~F.col(f"_old.`{c}`").eqNullSafe(F.col(f"_new.`{c}`")) for c in others}
    counts = both.agg(*[F.count_if(changed.get(c, alone)).alias(f"n{i}") for i, c in enumerate(written.columns)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("different"))
        for i, c in enumerate(written.columns)])).alias("_c")).select("_c.*")
