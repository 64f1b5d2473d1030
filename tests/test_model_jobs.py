"""Model and graph jobs on the generated tables, recomputed with NumPy from the stored sample."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from alpenglow.functions.stats import chi2_sf, normal_two_sided_p
from alpenglow.plans import graph, models, panel

TERMS = ["snowfall", "log_gdp", "log_population"]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def sample(spark, root):
    return panel.model_frame(spark, root).toPandas()


def least_squares(x, y):
    """Coefficients, HC3 errors and residuals."""
    inverse = np.linalg.inv(x.T @ x)
    beta = inverse @ x.T @ y
    e = y - x @ beta
    h = np.einsum("ij,jk,ik->i", x, inverse, x)
    cov = inverse @ (x * (e ** 2 / (1 - h) ** 2)[:, None]).T @ x @ inverse
    return beta, np.sqrt(np.diag(cov)), e


def test_coefficients_statistics_and_heteroskedasticity(spark, root, sample):
    x = np.column_stack([np.ones(len(sample)), sample[TERMS]])
    y = sample.log_total_medals.to_numpy()
    beta, error, e = least_squares(x, y)
    table = {r.term: r for r in models.ols_snowfall_models(spark, root).collect() if r.model == "B"}
    for term, b, s in zip(["Intercept", *TERMS], beta, error):
        p = normal_two_sided_p(b / s)
        assert tuple(table[term])[2:8] == pytest.approx(
            (b, s, b / s, p, b - 1.959963984540054 * s, b + 1.959963984540054 * s), rel=1e-6)
        assert table[term].stars == ("***" if p < 0.001 else "**" if p < 0.01 else "*" if p < 0.05 else "")
    n, k = x.shape
    fit = {r.model: r for r in models.model_fit_statistics(spark, root).collect()}["B"]
    likelihood = -n / 2 * (math.log(2 * math.pi * (e @ e) / n) + 1)
    r2 = 1 - e @ e / ((y - y.mean()) ** 2).sum()
    assert (fit.n, fit.k) == (n, k)
    assert tuple(fit)[3:7] == pytest.approx(
        (likelihood, 2 * k - 2 * likelihood, r2, 1 - (1 - r2) * (n - 1) / (n - k)), rel=1e-7)
    squares = e ** 2
    left = squares - x @ np.linalg.lstsq(x, squares, rcond=None)[0]
    stat = n * (1 - left @ left / ((squares - squares.mean()) ** 2).sum())
    test = models.breusch_pagan_test(spark, root).first()
    assert (test.lm_stat, test.df, test.p_value) == pytest.approx((stat, k - 1, chi2_sf(stat, k - 1)), rel=1e-5)
    assert test.heteroskedastic == (test.p_value < 0.05)


def test_year_effects(spark, root, sample):
    years = sorted(sample.year_fe.unique())[1:]
    x = np.column_stack([np.ones(len(sample)), sample[TERMS], *[sample.year_fe == y for y in years]]).astype(float)
    beta = np.linalg.lstsq(x, sample.log_total_medals, rcond=None)[0]
    table = {r.term: r.estimate for r in models.ols_year_effects(spark, root).collect()}
    assert [table[t] for t in ["Intercept", *TERMS]] == pytest.approx(beta[:4], rel=1e-6)


def test_ratios_residuals_and_comparison(spark, root, sample):
    coefficients = {(r.model, r.term): r for job in (models.negative_binomial_medals, models.logistic_any_medal)
                    for r in job(spark, root).collect()}
    for r in models.effect_ratios(spark, root).collect():
        source = coefficients[r.model, r.term]
        assert (r.ratio, r.ratio_low, r.ratio_high) == pytest.approx(
            tuple(math.exp(v) for v in (source.estimate, source.ci_low, source.ci_high)))
        assert r.kind == {"F": "rate_ratio", "G": "odds_ratio"}[r.model]
    residuals = models.count_fit_residuals(spark, root).toPandas()
    assert len(residuals) == len(sample)
    assert residuals.residual.to_numpy() == pytest.approx(residuals.total_medals - residuals.fitted)
    compared = {r.model: r for r in models.snowfall_effect_comparison(spark, root).collect()}
    assert set(compared) == {"A", "B", "C", "F", "G"}
    assert compared["F"].estimate == coefficients["F", "snowfall"].estimate
    assert all(r.direction == ("positive" if r.estimate > 0 else "negative") and r.significant == (r.p_value < 0.05)
               for r in compared.values())


def test_holdout_scores_come_from_the_training_rows(spark, root, sample):
    split = {(r.country, r.year): r.split for r in models.stratified_holdout_split(spark, root).collect()}
    tag = [split[key] for key in zip(sample.country, sample.year)]
    train = sample[[t == "train" for t in tag]]
    scores = models.holdout_scoring(spark, root).collect()
    assert len(scores) == tag.count("test") > 0
    x, y, beta = np.column_stack([np.ones(len(train)), train[TERMS]]), train.won_any_medal.to_numpy(), np.zeros(4)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    features = sample.set_index(["country", "year"])[TERMS]
    for r in scores:
        expected = 1 / (1 + math.exp(-beta[0] - features.loc[(r.country, r.year)].to_numpy() @ beta[1:]))
        assert r.probability == pytest.approx(expected, rel=1e-5) and r.predicted == (r.probability >= 0.5)


def test_node_tables_agree(spark, root):
    nodes = graph.node_metrics_table(spark, root).toPandas().set_index("node_id")
    vertices = graph.graph(spark, root).vertices.toPandas().set_index("node_id")
    assert set(nodes.index) == set(vertices.index) and not nodes.isna().any().any()
    for r in graph.community_profile(spark, root).collect():
        inside = vertices.loc[r.members]
        assert set(r.members) == set(nodes.index[nodes.community == r.community]) and r.members == sorted(r.members)
        assert (r.size, r.total_medals, r.winners) == (len(inside), inside.total_medals.sum(), inside.won_any.sum())
        assert (r.mean_snowfall, r.winner_percent) == pytest.approx(
            (inside.avg_snowfall.mean(), 100 * inside.won_any.mean()))
    leaders = graph.centrality_leaderboards(spark, root).toPandas()
    for metric, count in graph.LEADERBOARDS:
        best = nodes.sort_values([metric, "node_id"], ascending=[False, True]).index[:count]
        assert list(leaders[leaders.metric == metric].sort_values("rank").node_id) == list(best)
    slope, intercept = np.polyfit(nodes.weighted_degree, nodes.total_medals.astype(float), 1)
    line = graph.degree_medal_trend(spark, root).first()
    assert (line.n, line.slope, line.intercept) == pytest.approx((len(nodes), slope, intercept))
