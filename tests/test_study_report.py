"""The run of all outputs, and the figure table, on small made-up inputs."""

import pytest
from pyspark.sql import functions as F

from alpenglow.plans.graph import figure_nodes
from alpenglow.plans.report import write_outputs
from alpenglow.store import TableStore


def test_one_failed_output_stops_no_other(spark, tmp_path):
    def rows(spark, root):
        return spark.range(3)

    def broken_plan(spark, root):
        raise ValueError("no such model")

    def broken_rows(spark, root):
        return spark.range(3).select(F.raise_error(F.lit("bad value")).alias("x"))

    stages = {"one": {"first": rows, "plan": broken_plan}, "two": {"rows": broken_rows, "none": lambda s, r:
                                                                    s.range(0), "last": rows}}
    store = TableStore(spark, str(tmp_path))
    report = {r.output: (r.stage, r.status, r.n_rows) for r in write_outputs(store, stages, "").collect()}
    assert report == {"first": ("one", "written", 3), "plan": ("one", "failed", None),
                      "rows": ("two", "failed", None), "none": ("two", "written", 0),
                      "last": ("two", "written", 3)}
    assert store.version("rows") is None and store.read("last").count() == 3
    stages["one"]["first"] = lambda s, r: s.range(5)
    write_outputs(store, stages, "")
    assert store.read("first").count() == 5


@pytest.mark.parametrize("most, sizes", [(20, [50.0, 450.0]), (0, [50.0, 50.0])])
def test_figure_nodes(spark, most, sizes):
    nodes = spark.createDataFrame([("a", 0, 0, 0.0, 0.0, 0.0, 0.1, 9), ("b", most, 1, 2.0, 0.5, 0.5, 0.9, 0)],
                                  "node_id string, total_medals bigint, won_any int, weighted_degree double, "
                                  "betweenness double, closeness double, pagerank double, community int")
    leaders = spark.createDataFrame([("b", ["total_medals", "closeness"])], "node_id string, _leads array<string>")
    line = spark.createDataFrame([(3.0, 1.0)], "slope double, intercept double")
    a, b = sorted(figure_nodes(nodes, leaders, line).collect())
    assert [a.node_size, b.node_size] == sizes and (a.colour, b.colour) == (1, 0)
    assert (a.medal_label, b.medal_label) == (False, most > 5)
    assert (a.top_medals, a.top_closeness) == (False, False)
    assert (b.top_medals, b.top_closeness, b.top_pagerank, b.top_betweenness) == (True, True, False, False)
    assert (a.trend_medals, b.trend_medals) == (1.0, 7.0)
    no_line = spark.createDataFrame([(None, None)], "slope double, intercept double")
    assert [r.trend_medals for r in figure_nodes(nodes, leaders, no_line).collect()] == [None, None]
