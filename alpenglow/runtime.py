"""Session-level helpers: the shared checkpoint folder and lineage cutting."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


_LOCAL_FOLDERS: dict[str, str] = {}
_SCRATCH: ContextVar[str | None] = ContextVar("scratch folder", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there and a job without it fails fast.  Only a
    local-mode session without the setting (a test or a laptop run) gets a private folder
    of its own, made once per application.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        app = sc.applicationId
        if app not in _LOCAL_FOLDERS:
            _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="alpenglow-ckpt-")
        path = _LOCAL_FOLDERS[app]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def stored_folder(spark: SparkSession) -> str:
    """Where this library keeps its intermediate tables, below the checkpoint folder."""
    return _SCRATCH.get() or f"{checkpoint_dir(spark).rstrip('/')}/alpenglow-stored"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete, at the end, the intermediate tables that the block stores.

    Results outlive the block if they are stored by the function it yields.
    """
    outer, folder = _SCRATCH.get(), f"{stored_folder(spark)}/scratch-{uuid.uuid4().hex}"

    def keep(df: DataFrame) -> DataFrame:
        inner = _SCRATCH.set(outer)
        try:
            return cut_lineage(df)
        finally:
            _SCRATCH.reset(inner)

    token = _SCRATCH.set(folder)
    try:
        yield keep
    finally:
        _SCRATCH.reset(token)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the reliable checkpoint folder and read it back.

    Iterative operators call this between rounds so that plans stay short and a lost
    executor never forces a replay of the whole loop.  A stored Parquet table (unlike an
    RDD checkpoint) carries file-size statistics, so the planner can broadcast the small
    per-round tables instead of shuffling them.  Each call writes a new folder made for it.
    """
    spark = df.sparkSession
    path = f"{stored_folder(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan of fewer than eight input splits over the cores.

    A small input stored as one file would otherwise be parsed by a single task.  The limit is
    fixed, so at most seven splits ever move, however many cores there are.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(8, parallelism):
        return df.repartition(parallelism)
    return df
