"""ROC, AUC, Youden point, histogram and the stratified split on small inputs."""

from __future__ import annotations

import math

import pytest

from alpenglow.operators import evaluation as ev


def test_roc_known_case(spark):
    scored = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)],
                                   "actual int, probability double")
    counts = ev.score_counts(scored)
    auc = ev.rank_auc(counts).first()
    assert auc["auc"] == pytest.approx(0.75) and auc["rating"] == "Moderate"
    pts = ev.roc_points(counts).orderBy("position").collect()
    assert pts[0]["threshold"] == math.inf and (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0)
    assert [(p["fpr"], p["tpr"]) for p in pts] == [(0, 0), (0, 0.5), (0.5, 0.5), (0.5, 1), (1, 1)]
    best = ev.youden_point(ev.roc_points(counts)).first()
    assert best["threshold"] == pytest.approx(0.8) and best["j"] == pytest.approx(0.5)


def test_roc_drops_points_between_equal_steps(spark):
    scored = spark.createDataFrame([(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.2), (0, 0.1)],
                                   "actual int, probability double")
    pts = ev.roc_points(ev.score_counts(scored)).orderBy("position").collect()
    assert [p["threshold"] for p in pts] == [math.inf, 0.9, 0.7, 0.1]
    assert [(p["fpr"], p["tpr"]) for p in pts] == [(0, 0), (0, pytest.approx(1 / 3)), (0, 1), (1, 1)]
    assert [p["position"] for p in pts] == [0, 1, 2, 3]


def test_first_roc_point_without_negatives(spark):
    scored = spark.createDataFrame([(1, 0.9), (1, 0.4)], "actual int, probability double")
    first = ev.roc_points(ev.score_counts(scored)).orderBy("position").first()
    assert (first["fpr"], first["tpr"]) == (0.0, 0.0)


def test_auc_with_ties_and_one_class(spark):
    scored = spark.createDataFrame([(0, 0.5), (1, 0.5), (1, 0.9), (0, 0.1)],
                                   "actual int, probability double")
    assert ev.rank_auc(ev.score_counts(scored)).first()["auc"] == pytest.approx(0.875)
    only = spark.createDataFrame([(1, 0.5), (1, 0.7)], "actual int, probability double")
    r = ev.rank_auc(ev.score_counts(only)).first()
    assert r["auc"] is None and r["n_positive"] == 2


def test_histogram_edges(spark):
    vals = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4, 4]], "r double")
    h = ev.histogram(vals, "r", 4).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 1, 1, 3]
    assert h[0]["bin_low"] == 0.0 and h[-1]["bin_high"] == 4.0
    same = spark.createDataFrame([(2.0,), (2.0,)], "r double")
    h = ev.histogram(same, "r", 40).collect()
    assert len(h) == 40 and sum(r["count"] for r in h) == 2


def test_classification_report(spark):
    scored = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)],
                                   "actual int, predicted int")
    rep = {r["label"]: r for r in ev.classification_report(scored).collect()}
    assert rep["1"]["precision"] == pytest.approx(0.5) and rep["1"]["recall"] == pytest.approx(0.5)
    assert rep["0"]["precision"] == pytest.approx(2 / 3) and rep["0"]["support"] == 3
    assert rep["accuracy"]["f1"] == pytest.approx(0.6) and rep["accuracy"]["support"] == 5
    never = spark.createDataFrame([(1, 0), (0, 0)], "actual int, predicted int")
    rep = {r["label"]: r for r in ev.classification_report(never).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["f1"] == 0.0


def test_stratified_split_quotas_and_stability(spark):
    rows = [(f"c{i:03d}", 2000 + i % 7, int(i % 10 < 3)) for i in range(97)]
    df = spark.createDataFrame(rows, "country string, year int, won int")
    a = ev.stratified_split(df, "won", ["country", "year"])
    b = ev.stratified_split(df.repartition(5).orderBy("year"), "won", ["country", "year"])
    ta = {(r["country"], r["year"]) for r in a.filter("split = 'test'").collect()}
    tb = {(r["country"], r["year"]) for r in b.filter("split = 'test'").collect()}
    assert ta == tb and len(ta) == math.ceil(0.2 * 97)
    won = sum(1 for r in rows if r[2] == 1)
    test_won = sum(1 for r in a.filter("split = 'test' and won = 1").collect())
    exact = len(ta) * won / 97
    assert test_won in (math.floor(exact), math.ceil(exact))
    assert a.count() == 97
