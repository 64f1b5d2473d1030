"""Resumable end-to-end run: ingest, clean and integrate, writing every stage's table.

A stage is skipped when its stored table is complete and newer than the tables it is made from.  So a
rerun after a stop goes on at the first missing table, and a stopped ``refresh`` never leaves old
tables behind new ones: whatever lies behind a new table is computed again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from alpenglow.plans.panel import PanelBuild
from alpenglow.runtime import checkpoint_dir
from alpenglow.store import TableStore, folder_state

OUT_DIR_CONF = "spark.alpenglow.panel.dir"


class PanelRun:
    """One run of all panel stages into ``out_dir``; ``refresh`` computes every stage again."""

    def __init__(self, spark: SparkSession, root: str, out_dir: str, refresh: bool = False):
        self.store = TableStore(spark, out_dir)
        self.build = PanelBuild(spark, root, self.store, resume=not refresh)

    def run(self) -> DataFrame:
        """Compute or reuse every stage, store the row counts and return the master table."""
        self.build.missing
        self.build.attrition
        self.store.put("row_counts", self.store.report())
        return self.build.master

    def report(self) -> DataFrame:
        """Status (written or skipped), rows and nulls of every stage table."""
        return self.store.read("row_counts")


def default_out_dir(spark: SparkSession, root: str) -> str:
    """A folder for this input under ``spark.alpenglow.panel.dir`` or the shared checkpoint folder.

    Reruns on unchanged files resume there; changed files get a folder of their own.
    """
    base = spark.conf.get(OUT_DIR_CONF, None) or f"{checkpoint_dir(spark).rstrip('/')}/panel-run"
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/{name}-{folder_state(spark, root)}"


def panel_refresh_run(spark: SparkSession, root: str, out_dir: str | None = None,
                      refresh: bool = False) -> DataFrame:
    """Run (or resume) every stage and return the stored master table."""
    return PanelRun(spark, root, out_dir or default_out_dir(spark, root), refresh).run()
