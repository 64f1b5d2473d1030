"""Refits without one group at a time, and tests of single terms, against separate fits."""

import numpy as np
import pytest

from alpenglow.operators import regression as rg

SCHEMA = "country string, a double, b double, y double"


def frame(spark, rows):
    return spark.createDataFrame([(g, *map(float, r)) for g, *r in rows], SCHEMA)


def test_refits_equal_single_fits(spark):
    rng = np.random.default_rng(5)
    rows = [(f"c{i % 7}", a, b, 1 + a - 2 * b + e * (1 + abs(a))) for i, (a, b, e) in
            enumerate(rng.normal(size=(50, 3)))]
    rows += [("big", 1e4 + i, i * i, i) for i in range(40)]
    df, d = frame(spark, rows), rg.design(["a", "b"])
    found = rg.leave_one_group_out(df, "country", "y", d, "a")
    assert sum(n for n, _ in found.values()) == len(rows) and len(found) == 8
    for group, (_, test) in found.items():
        fit = rg.ols_hc3(df.filter(df.country != group), "y", d, "T")
        assert test == pytest.approx(rg.term_test(fit, d, "a"), rel=1e-6)


def test_undetermined_refits_are_null(spark):
    # without "vary" the predictor is constant; without "far" all is well; "far" alone has leverage 1 else
    rows = [("same", 1, 0, 2), ("same", 1, 1, 3), ("same", 1, 2, 5), ("vary", 2, 5, 1), ("vary", 2, 1, 4)]
    found = rg.leave_one_group_out(frame(spark, rows), "country", "y", rg.design(["a"]), "a")
    assert found["vary"] == (2, rg.TermTest()) and found["same"] == (3, rg.TermTest())
    lone = rows[:3] + [("other", 1, 3, 4), ("far", 9, 0, 7)]
    found = rg.leave_one_group_out(frame(spark, lone), "country", "y", rg.design(["a"]), "a")
    assert found["other"][1].estimate == pytest.approx((7 - 10 / 3) / 8)
    assert found["other"][1][1:] == (None, None) and found["far"] == (1, rg.TermTest())
    assert rg.leave_one_group_out(frame(spark, []), "country", "y", rg.design(["a"]), "a") == {}


def test_term_test_of_exact_and_collinear_fits(spark):
    d = rg.design(["a", "b"])
    exact = frame(spark, [("x", i, i % 3, 2 * i) for i in range(9)])
    assert rg.term_test(rg.ols_hc3(exact, "y", d, "T"), d, "a").estimate == pytest.approx(2.0)
    doubled = frame(spark, [("x", i, 2 * i, i * i) for i in range(9)])
    assert rg.term_test(rg.ols_hc3(doubled, "y", d, "T"), d, "a") == rg.TermTest()
