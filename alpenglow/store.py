"""Result tables written in versions, with row and null counts gathered during the write.

Every write makes a new folder ``<folder>/<table>/<version>``, and readers take the newest complete
one, so a stopped write leaves nothing half-done in sight and nothing is ever deleted.  Versions are
ordered by time: a table is current if it is newer than all tables it was made from.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alpenglow.functions.columns import is_missing

LOG = logging.getLogger(__name__)
REPORT_SCHEMA = "table string, status string, rows bigint, nulls map<string, bigint>"


def _entries(spark: SparkSession, path: str) -> list:
    """Status of the files and folders in ``path``, through Spark's own file systems."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.listStatus(folder)) if fs.exists(folder) else []


def folder_state(spark: SparkSession, root: str) -> str:
    """A digest of the names, sizes and times of all files under the tables of ``root``."""
    seen = []
    for entry in _entries(spark, root):
        inner = _entries(spark, entry.getPath().toString()) if entry.isDirectory() else [entry]
        seen += [(e.getPath().toString(), e.getLen(), e.getModificationTime()) for e in inner]
    return hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()[:16]


def _null_counts(df: DataFrame) -> dict[str, F.Column]:
    """Missing values per column; NaN counts as missing."""
    def missing(field: T.StructField) -> F.Column:
        number = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        return is_missing(f"`{field.name}`") if number else F.col(f"`{field.name}`").isNull()
    return {f.name: F.count_if(missing(f)) for f in df.schema}


class TableStore:
    """Versioned tables under one folder, and a report of what this object wrote or reused."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self.results: dict[str, tuple[str, int, dict[str, int] | None]] = {}

    def new_path(self, name: str) -> str:
        """A folder of its own for the next version of a table."""
        return f"{self.folder}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def version(self, name: str) -> str | None:
        """The newest complete version of a table."""
        names = [e.getPath().toString() for e in _entries(self.spark, f"{self.folder}/{name}")]
        for path in sorted(names, reverse=True):
            if any(e.getPath().getName() == "_SUCCESS" for e in _entries(self.spark, path)):
                return path.rsplit("/", 1)[1]
        return None

    def is_current(self, name: str, inputs: tuple[str, ...]) -> bool:
        """Whether a complete version exists that is newer than those of all its inputs."""
        own = self.version(name)
        return own is not None and all((self.version(i) or "") < own for i in inputs)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}/{self.version(name)}")

    def reuse(self, name: str) -> DataFrame:
        """Read a stored table and list it in the report as skipped."""
        stored = self.read(name)
        self.results[name] = ("skipped", stored.count(), None)
        return stored

    def write(self, name: str, df: DataFrame, save: Callable[[DataFrame, str], None] | None = None) -> str:
        """Write a new version (Parquet unless ``save`` says otherwise) and return its path."""
        path, seen = self.new_path(name), Observation(f"write-{uuid.uuid4().hex}")
        nulls = _null_counts(df)
        counts = [F.count(F.lit(1)).alias("rows"), *[c.alias(f"n{i}") for i, c in enumerate(nulls.values())]]
        watched = df.observe(seen, *counts)
        if save:
            save(watched, path)
        else:
            watched.write.parquet(path)
        try:
            found = seen.get
        except Py4JJavaError:  # the planner drops the counters of a result it proves to be empty
            found = {}
        self.results[name] = ("written", found.get("rows", 0),
                              {c: found.get(f"n{i}", 0) for i, c in enumerate(nulls)})
        status, rows, gaps = self.results[name]
        LOG.info("%s %s: %d rows, missing %s", status, name, rows, {c: n for c, n in gaps.items() if n})
        return path

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        return self.spark.read.parquet(self.write(name, df))

    def report(self) -> DataFrame:
        """Status, rows and nulls per column of every table written or reused so far."""
        return self.spark.createDataFrame([(n, *r) for n, r in self.results.items()], REPORT_SCHEMA)
