"""Model estimators against values worked out by hand and against dense NumPy algebra."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from alpenglow.functions.stats import chi2_sf, normal_two_sided_p
from alpenglow.operators import regression as rg


def test_ols_hc3_known_case(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in
                                zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])], "x double, y double")
    fit = rg.ols_hc3(df, "y", rg.design(["x"]), "T")
    assert fit.beta == pytest.approx([2.2, 0.6], abs=1e-12)
    assert fit.r2 == pytest.approx(0.6, abs=1e-12)
    assert fit.se() == pytest.approx([1.689237, 0.429760], abs=1e-6)


def test_ols_hc3_matches_numpy(spark):
    rng = np.random.default_rng(3)
    n = 60
    x = rng.normal(size=(n, 2))
    y = 1.0 + x @ np.array([0.5, -2.0]) + rng.normal(size=n) * (1 + np.abs(x[:, 0]))
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)],
                               "a double, b double, y double")
    fit = rg.ols_hc3(df, "y", rg.design(["a", "b"]), "T")
    X = np.column_stack([np.ones(n), x])
    B = np.linalg.inv(X.T @ X)
    beta = B @ X.T @ y
    e = y - X @ beta
    h = np.einsum("ij,jk,ik->i", X, B, X)
    meat = (X * (e ** 2 / (1 - h) ** 2)[:, None]).T @ X
    se = np.sqrt(np.diag(B @ meat @ B))
    assert fit.beta == pytest.approx(beta, rel=1e-9)
    assert fit.se() == pytest.approx(se, rel=1e-9)


def test_absorbed_group_effects_equal_dummy_regression(spark):
    rng = np.random.default_rng(7)
    groups = np.repeat(np.arange(6), [2, 3, 4, 5, 3, 2])
    n = len(groups)
    x = rng.normal(size=n) + groups * 0.3
    y = 0.7 * x + groups * 0.5 + rng.normal(size=n)
    rows = [(f"g{g}", float(a), float(b)) for g, a, b in zip(groups, x, y)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    raw = rg.design(["x"], intercept=False)
    within, d = rg.within_transform(df, "g", raw, "y")
    fit = rg.ols_hc3(within, "y", d, "D", leverage_offset=F.lit(1.0) / F.col("_group_size"),
                     scale=rg.centred_squares(df, raw), centred_tss=False)
    dummies = np.column_stack([(groups == k).astype(float) for k in range(6)])
    X = np.column_stack([x, dummies])
    B = np.linalg.inv(X.T @ X)
    beta = B @ X.T @ y
    e = y - X @ beta
    h = np.einsum("ij,jk,ik->i", X, B, X)
    meat = (X * (e ** 2 / (1 - h) ** 2)[:, None]).T @ X
    se = np.sqrt(np.diag(B @ meat @ B))
    assert fit.beta[0] == pytest.approx(beta[0], rel=1e-9)
    assert fit.se()[0] == pytest.approx(se[0], rel=1e-8)


def test_collinear_predictor_is_dropped(spark):
    rows = [(float(i), 2.0 * i + 1.0, float(i % 3), float(i * i % 7)) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    fit = rg.ols_hc3(df, "y", rg.design(["a", "b", "c"]), "T")
    assert fit.names == ["Intercept", "a", "c"]


def _nb_loglik(beta, alpha, X, y):
    mu = np.exp(X @ beta)
    r = 1.0 / alpha
    ll = 0.0
    for yi, mi in zip(y, mu):
        ll += (math.lgamma(yi + r) - math.lgamma(r) - math.lgamma(yi + 1)
               + r * math.log(r / (r + mi)) + yi * math.log(mi / (r + mi)))
    return ll


def test_negative_binomial_is_a_maximum(spark):
    rng = np.random.default_rng(11)
    n = 300
    x = rng.normal(size=n)
    mu = np.exp(0.4 + 0.6 * x)
    y = rng.negative_binomial(n=2.0, p=2.0 / (2.0 + mu))
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, y)], "x double, y bigint")
    fit = rg.negative_binomial(df, "y", rg.design(["x"]), "F")
    X = np.column_stack([np.ones(n), x])
    beta, alpha = fit.beta[:2], fit.beta[2]
    ll = _nb_loglik(beta, alpha, X, y)
    assert fit.log_likelihood == pytest.approx(ll, rel=1e-9)
    eps = 1e-5
    for i in range(2):
        step = np.zeros(2)
        step[i] = eps
        assert _nb_loglik(beta + step, alpha, X, y) <= ll + 1e-7
        assert _nb_loglik(beta - step, alpha, X, y) <= ll + 1e-7
    assert _nb_loglik(beta, alpha * (1 + eps), X, y) <= ll + 1e-7
    assert _nb_loglik(beta, alpha * (1 - eps), X, y) <= ll + 1e-7
    assert 0.2 < alpha < 1.5


def test_logistic_matches_numpy_newton(spark):
    rng = np.random.default_rng(5)
    n = 200
    x = rng.normal(size=(n, 2))
    p = 1 / (1 + np.exp(-(0.3 + x @ np.array([1.0, -0.5]))))
    y = (rng.uniform(size=n) < p).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)],
                               "a double, b double, y int")
    fit = rg.logistic(df, "y", rg.design(["a", "b"]), "G")
    X = np.column_stack([np.ones(n), x])
    beta = np.zeros(3)
    for _ in range(50):
        pr = 1 / (1 + np.exp(-X @ beta))
        info = (X * (pr * (1 - pr))[:, None]).T @ X
        beta = beta + np.linalg.solve(info, X.T @ (y - pr))
    pr = 1 / (1 + np.exp(-X @ beta))
    info = (X * (pr * (1 - pr))[:, None]).T @ X
    assert fit.beta == pytest.approx(beta, rel=1e-8)
    assert fit.se() == pytest.approx(np.sqrt(np.diag(np.linalg.inv(info))), rel=1e-6)


def test_logistic_separation_is_reported(spark):
    df = spark.createDataFrame([(float(i), int(i > 4)) for i in range(10)], "x double, y int")
    with pytest.raises(rg.SeparationError):
        rg.logistic(df, "y", rg.design(["x"]), "G")


def test_distribution_tails():
    assert normal_two_sided_p(1.959964) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(7.814728, 3) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(0.0, 3) == 1.0


def test_one_far_point_keeps_the_logit_fit(spark):
    rows = [(float(i % 10), int((i * 7) % 10 < i % 10)) for i in range(80)] + [(200.0, 1)]
    fit = rg.logistic(spark.createDataFrame(rows, "x double, y int"), "y", rg.design(["x"]), "G")
    assert np.isfinite(fit.beta).all() and fit.beta[1] * 200 > 30
    apart = spark.createDataFrame([(float(i), int(i > 4)) for i in range(10)], "x double, y int")
    with pytest.raises(rg.SeparationError):
        rg.logistic(apart, "y", rg.design(["x"]), "G")


def test_collinear_pair_leaves_other_inflation_factors(spark):
    rows = [(float(i), 2.0 * i, float((i * 7) % 11)) for i in range(30)]
    found = dict(rg.variance_inflation(spark.createDataFrame(rows, "a double, b double, c double"),
                                    ["a", "b", "c"]))
    assert found["a"] is None and found["b"] is None and 1 <= found["c"] < 1.5


def test_a_count_fit_that_stops_early_is_an_error(spark):
    df = spark.createDataFrame([(float(i), i * i % 7) for i in range(30)], "x double, y int")
    with pytest.raises(rg.ConvergenceError):
        rg.negative_binomial(df, "y", rg.design(["x"]), "T", max_iter=1)
