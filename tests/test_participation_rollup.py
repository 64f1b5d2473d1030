"""The participation roll-up on a few made-up entries."""

from alpenglow.operators.participation import participation_rollup
from alpenglow.sources.tables import SCHEMAS


def test_rollup_counts_labels_and_athletes(spark):
    people = [("Ann", "B", "Gold"), ("Ann", "A", "NA"), ("Bo", "A", None), ("Cy", "B", "Silver"), (None, None, "Gold"),
              (None, None, "Bronze"), (None, None, "")]
    rows = [{"name": n, "team": t, "medal": m, "noc": "XAA", "year": 1994, "season": "Winter"} for n, t, m in people]
    rows += [{"name": "Di", "team": None, "medal": None, "noc": "XBB", "year": 1994, "season": "Winter"}]
    rows = [tuple(r.get(f) for f in SCHEMAS["athlete_entries"].names) for r in rows]
    rollup = participation_rollup(spark.createDataFrame(rows, SCHEMAS["athlete_entries"]))
    assert {tuple(r) for r in rollup.collect()} == {("XAA", 1994, "A", 3, 2, 1, 1, 4), ("XBB", 1994, None, 1, 0, 0, 0, 0)}
    assert "mode(" not in rollup._jdf.queryExecution().optimizedPlan().toString()
