"""The whole study in one run: every result table, written from one stored master table."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from alpenglow.plans import graph, models, summaries
from alpenglow.plans.panel import build
from alpenglow.runtime import stored_folder
from alpenglow.store import TableStore

LOG = logging.getLogger(__name__)
Job = Callable[[SparkSession, str], DataFrame]

STAGES: dict[str, dict[str, Job]] = {
    "descriptive": {
        "distribution_summary": summaries.distribution_summary,
        "correlation_matrix": summaries.correlation_matrix,
        "snowfall_quartile_medals": summaries.snowfall_quartile_medals,
    },
    "models": {
        "ols_snowfall_models": models.ols_snowfall_models,
        "ols_year_effects": models.ols_year_effects,
        "negative_binomial_medals": models.negative_binomial_medals,
        "logistic_any_medal": models.logistic_any_medal,
        "model_fit_statistics": models.model_fit_statistics,
        "breusch_pagan_test": models.breusch_pagan_test,
        "variance_inflation": models.variance_inflation,
        "snowfall_effect_comparison": models.snowfall_effect_comparison,
        "count_fit_residuals": models.count_fit_residuals,
        "roc_auc_summary": models.roc_auc_summary,
        "youden_threshold": models.youden_threshold,
    },
    "graph": {
        "similarity_graph_edges": graph.similarity_graph_edges,
        "node_metrics_table": graph.node_metrics_table,
        "community_profile": graph.community_profile,
        "shortest_path_pairs": graph.shortest_path_pairs,
        "degree_medal_trend": graph.degree_medal_trend,
    },
    "map": {"choropleth_table": summaries.choropleth_table},
}


def write_outputs(store: TableStore, stages: dict[str, dict[str, Job]], root: str) -> DataFrame:
    """Write every output; one that fails is reported and stops only the outputs that need it.

    Shared inputs, such as a fitted model, are computed once by whichever output asks first; if that
    fails, each output that needs it fails too.  Returns ``output, stage, status, n_rows``.
    """
    rows = []
    for stage, outputs in stages.items():
        for name, job in outputs.items():
            try:
                store.write(name, job(store.spark, root))
                rows.append((name, stage, "written", store.results[name][1]))
            except Exception:
                LOG.exception("output %s failed", name)
                rows.append((name, stage, "failed", None))
    return store.spark.createDataFrame(rows, "output string, stage string, status string, n_rows bigint")


def study_report_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the master table and all result tables to ``out_dir`` and report them.

    A rerun adds newer versions, which readers of the store then take.  By default the tables go to a
    folder for this input under the checkpoint folder.
    """
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    store = TableStore(spark, out_dir or f"{stored_folder(spark)}/study-{name}")
    store.write("master_panel", build(spark, root).master)
    return store.put("report", write_outputs(store, STAGES, root))
