"""The resumable panel run and the place-name resolver."""

from __future__ import annotations

import glob
import os
import random
import tempfile

from alpenglow.operators import names
from alpenglow.plans import panel
from alpenglow.plans.refresh import PanelRun


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def statuses(run):
    return {r["table"]: r["status"] for r in run.report().collect()}


def test_refresh_run_resumes_without_duplicates(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="panel-run-test-")
    first = PanelRun(spark, root, out)
    master = first.run()
    want = rows_of(panel.master_panel(spark, root))
    assert rows_of(master) == want
    assert set(statuses(first).values()) == {"written"}
    counts = {r["table"]: r for r in first.report().collect()}
    assert counts["master"]["rows"] == len(want)
    assert counts["master"]["nulls"]["gdp"] == sum(r.gdp is None for r in master.collect())
    # a stop during the last stages: their commit markers (made by this test's run) are missing
    for stage in ("snowfall_clean", "master"):
        for marker in glob.glob(os.path.join(out, stage, "*", "_SUCCESS")):
            os.remove(marker)
    second = PanelRun(spark, root, out)
    assert rows_of(second.run()) == want
    again = statuses(second)
    assert again["master"] == again["snowfall_clean"] == again["model_frame"] == "written"
    assert again["participation_raw"] == again["gdp_clean"] == "skipped"


def test_tables_behind_a_new_one_are_made_again(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="panel-run-test-")
    PanelRun(spark, root, out).run()
    stopped = PanelRun(spark, root, out, refresh=True)
    stopped.build.gdp_raw  # a refresh that ends after one new table
    resumed = PanelRun(spark, root, out)
    resumed.run()
    status = statuses(resumed)
    assert status["gdp_raw"] == status["population_clean"] == status["participation_clean"] == "skipped"
    assert status["gdp_clean"] == status["master"] == status["missing_report"] == "written"


def test_name_resolution_kinds_and_collisions(spark):
    # made-up outline names and gazetteer entries
    shapes = spark.createDataFrame([(1, "Norland"), (2, "Ostrava Republic"), (3, "Sudmark"),
                                    (4, "Nørland"), (5, "Atlantis"), (6, "Westeria")],
                                   "feature_id bigint, name string")
    gaz = spark.createDataFrame([("Norland", "NOR"), ("Ostrava Republik", "OST"),
                                 ("sudmark", "SUD"), ("Westeros", "WES")],
                                "alias string, code string")
    over = spark.createDataFrame([("Westeria", "WST")], "name string, code string")
    res = names.resolve_names(shapes, gaz, over)
    out = names.flag_collisions(shapes.join(res, "name"))
    got = {r["feature_id"]: (r["resolved_code"], r["match_kind"], r["collision"])
           for r in out.collect()}
    assert got[1] == ("NOR", "exact", True)
    assert got[4] == ("NOR", "case_accent", True)
    assert got[2][:2] == ("OST", "fuzzy")
    assert got[3][:2] == ("SUD", "case_accent")
    assert got[5] == (None, None, False)
    assert got[6][:2] == ("WST", "override")


def test_one_word_misspellings_resolve(spark):
    # deliberately misspelt names
    wrong = spark.createDataFrame([("Norwya",), ("Swedn",), ("Finlland",), ("Chad",)], "name string")
    right = spark.createDataFrame([("Norway", "NOR"), ("Sweden", "SWE"), ("Finland", "FIN"),
                                   ("Cuba", "CUB")], "alias string, code string")
    got = {r["name"]: (r["resolved_code"], r["distance"])
           for r in names.resolve_names(wrong, right).collect()}
    assert got == {"Norwya": ("NOR", 1), "Swedn": ("SWE", 1), "Finlland": ("FIN", 1),
                   "Chad": (None, None)}


def edit_distance(a, b):
    """Edits between two names; two swapped letters alone are one edit."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return 1 if row[-1] == 2 and sorted(a) == sorted(b) else row[-1]


def test_every_allowed_edit_is_found(spark):
    # made-up names of 3 to 40 letters, misspelt at random as far as the rule allows
    draw = random.Random(3)
    right = {"".join(draw.choices("abcdefghijklmnop", k=n)) for n in [*range(3, 21), 30, 40] for _ in range(4)}
    wrong = {}
    for name in sorted(right):
        for edits in range(1, max(1, len(name) // 5) + 1):
            for _ in range(4):
                letters = list(name)
                for _ in range(edits):
                    at = draw.randrange(len(letters))
                    change = draw.choice(["drop", "add", "replace"])
                    letters[at:at + (change != "add")] = [] if change == "drop" else [draw.choice("xyz")]
                wrong["".join(letters)] = name
        at = draw.randrange(len(name) - 1)
        wrong[name[:at] + name[at + 1] + name[at] + name[at + 2:]] = name
    gazetteer = spark.createDataFrame([(n, n) for n in right], "alias string, code string")
    found = {r["name"]: r["distance"] for r in names.resolve_names(
        spark.createDataFrame([(n,) for n in wrong], "name string"), gazetteer).collect()}
    for name in wrong:
        near = [d for alias in right if (d := edit_distance(name, alias)) <= max(1, max(len(name), len(alias)) // 5)]
        assert found[name] == (min(near) if near else None), (name, wrong[name])
