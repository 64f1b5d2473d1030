"""Quantiles and running sums across many ranges, against NumPy; all numbers are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from alpenglow.operators import evaluation as ev
from alpenglow.operators.ordering import exact_quantiles


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_quantiles(spark, many_ranges):
    rng = np.random.default_rng(8)
    values = [*rng.normal(size=200).round(1).tolist(), *[0.5] * 150]
    df = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "x double")
    shares = [0.0, 0.1, 0.25, 0.5, 0.77, 1.0]
    assert exact_quantiles(df, F.col("x"), shares).first()[0] == pytest.approx(np.quantile(values, shares))
    assert exact_quantiles(df.filter("x is null"), F.col("x"), [0.5]).first()[0] is None
    assert exact_quantiles(df.filter("x = 0.5"), F.col("x"), [0.5]).first()[0] == [0.5]


def test_roc_points_across_ranges(spark, many_ranges):
    rng = np.random.default_rng(4)
    rows = [(int(rng.uniform() < s), float(s)) for s in rng.uniform(size=300).round(2)]
    points = ev.roc_points(ev.score_counts(spark.createDataFrame(rows, "actual int, probability double")))
    actual, score = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    every = [(np.inf, 0, 0)] + [(t, int((actual[score >= t] == 0).sum()), int(actual[score >= t].sum()))
                                for t in sorted(set(score), reverse=True)]
    kept = [p for i, p in enumerate(every) if i < 2 or i == len(every) - 1 or any(
        p[k] - every[i - 1][k] != every[i + 1][k] - p[k] for k in (1, 2))]
    found = sorted(map(tuple, points.collect()))
    assert [r[0] for r in found] == list(range(len(kept)))
    assert np.array([r[1:] for r in found])[1:] == pytest.approx(np.array(
        [(t, fp / (actual == 0).sum(), tp / actual.sum()) for t, fp, tp in kept])[1:])
