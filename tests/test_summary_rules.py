"""Worked cases of the roll-ups, map classes and descriptive statistics; all numbers are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from alpenglow.functions import columns as col
from alpenglow.operators import graph, mapping, summaries

MASTER = ("country string, noc_code string, team_name string, year int, total_medals bigint, gold bigint, "
          "silver bigint, bronze bigint, snowfall_mean_gridcell double, snowfall_total double, gdp double, "
          "population bigint, medals_per_million double")


@pytest.fixture(scope="module")
def master(spark):
    return spark.createDataFrame([
        ("AAA", "AA1", None, 1994, 3, 1, 1, 1, 10.0, 1.005, 2e9, 1_000_000, 3.0),
        ("AAA", "AA1", "Late", 1998, 1, 0, 1, 0, None, None, 4e9, None, None),
        ("BBB", "AA1", "Other", 1994, 0, 0, 0, 0, 21.0, 2.0, None, 5_000_000, 0.0),
        ("CCC", "CCC", None, 1994, 0, 0, 0, 0, None, None, 0.5, 10, None),
        ("DDD", None, "D", 1994, 9, 9, 0, 0, 1.0, 1.0, 1.0, 1, 1.0)], MASTER)


def test_committee_features(master):
    found = {r.node_id: r for r in summaries.entity_feature_summary(master).collect()}
    assert set(found) == {"AA1"}  # CCC has no snowfall, DDD no committee code
    r = found["AA1"]
    assert (r.total_medals, r.avg_snowfall, r.avg_gdp, r.avg_population, r.n_games) == (4, 15.5, 3e9, 3e6, 2)
    assert (r.country_name, r.team_name, r.won_any) == ("AAA", "Other", 1)
    assert (r.log_gdp, r.log_population) == (pytest.approx(math.log10(3e9)), pytest.approx(math.log10(3e6)))


def test_country_map_fields(master):
    found = {r.country: r for r in summaries.country_map_summary(master).collect()}
    a, c = found["AAA"], found["CCC"]
    assert (a.country_name, a.total_medals, a.silver, a.editions_attended) == ("Late", 4, 2, 2)
    assert (a.snowfall_mm_mean, a.snowfall_total_sum, a.medals_per_million) == (10.0, 1.0, 3.0)  # 1.005 is below a half
    assert (a.gdp_billions, a.population_millions) == (3.0, 1.0)
    assert (c.country_name, c.snowfall_mm_mean, c.snowfall_total_sum, c.medals_per_million) == ("CCC", 0.0, 0.0, 0.0)


def test_map_classes(spark, master):
    outlines = spark.createDataFrame([(1, "AAA", False, "A"), (2, "CCC", True, "C"), (3, "ZZZ", False, "Isle")],
                                     "feature_id int, code string, patched boolean, name string")
    attributes = mapping.outline_attributes(outlines, summaries.country_map_summary(master))
    breaks = [r.value for r in mapping.class_breaks(attributes).orderBy("position").collect()]
    snow = math.log1p(1.0)
    assert breaks == pytest.approx([0.0, round(snow, 6), snow + 1e-6], abs=1e-12)
    found = {r.feature_id: r for r in mapping.assign_classes(attributes, mapping.class_breaks(attributes)).collect()}
    assert [found[i].map_class for i in (1, 2, 3)] == [2 if round(snow, 6) <= snow else 1, 1, None]
    assert (found[3].country_name, found[3].noc_code, found[3].attended, found[3].total_medals) == ("Isle", "—", False, 0)


def test_break_quantiles(spark):
    values = [0.0, 0.0, *np.linspace(0.5, 4.0, 30).tolist()]
    df = spark.createDataFrame([(v,) for v in values], "snowfall_log double")
    expected = [0.0, *np.round(np.quantile(values[2:], mapping.BREAK_QUANTILES), 6), 4.0 + 1e-6]
    assert [r.value for r in mapping.class_breaks(df).orderBy("position").collect()] == pytest.approx(expected)


def test_descriptive_statistics(spark):
    medals, snow = [0, 1, 2, 3, 10], [5.0, 1.0, 2.0, 2.0, 9.0]
    df = spark.createDataFrame([(m, s, int(m > 0), 7.0) for m, s in zip(medals, snow)],
                               "total_medals int, snowfall double, won_any_medal int, same double")
    over = summaries.overdispersion_check(df).first()
    assert tuple(over) == (5, 3.2, pytest.approx(np.var(medals, ddof=1)), pytest.approx(np.var(medals, ddof=1) / 3.2), True)
    spread = {r.variable: r for r in summaries.distribution_summary(df, ["total_medals", "snowfall"]).collect()}["snowfall"]
    assert tuple(spread)[1:] == pytest.approx((5, np.mean(snow), np.std(snow, ddof=1), 1.0, 2.0, 2.0, 5.0, 9.0))
    corr = {(r.var_a, r.var_b): r["corr"] for r in
            summaries.correlation_matrix(df, ["total_medals", "snowfall", "same"]).collect()}
    assert corr["snowfall", "total_medals"] == pytest.approx(np.corrcoef(medals, snow)[0, 1])
    assert corr["snowfall", "snowfall"] == 1.0 and corr["same", "snowfall"] is None and corr["same", "same"] is None
    quartiles = {r.quartile: tuple(r)[1:] for r in summaries.quartile_comparison(df).collect()}
    assert quartiles == {1: (3, pytest.approx(2.0), 1.0, 1.0, 2.0), 3: (1, 0.0, 0.0, 5.0, 5.0), 4: (1, 10.0, 1.0, 9.0, 9.0)}


def test_column_rules(spark):
    df = spark.createDataFrame([(0.0,), (100.0,), (None,), (-5.0,), (0.5,)], "x double")
    found = [tuple(r) for r in df.select(col.log10_positive("x"), col.log10_clipped("x"),
                                         col.per_million(df.x, df.x * 0 + 2), col.flag(df.x > 0)).collect()]
    assert found == [(None, 0.0, 0.0, 0), (2.0, 2.0, 5e7, 1), (None, None, None, 0), (None, 0.0, -2.5e6, 0),
                     (pytest.approx(math.log10(0.5)), 0.0, 2.5e5, 1)]
    halves = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,)], "x double")
    assert [r[0] for r in halves.select(col.round_half_even("x", 0)).collect()] == [0.0, 2.0, 2.0, 0.0]
    labels = spark.createDataFrame([(" Aland* [a] [b] ",), ("Nor [x] way",)], "x string")
    assert [r[0] for r in labels.select(col.clean_label("x")).collect()] == ["Aland", "Nor [x] way"]


def test_standardized_features(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0)], "node_id string, x double, y double")
    assert sorted(map(tuple, graph.standardize(df, ["x", "y"]).collect())) == [("a", -1.0, 0.0), ("b", 1.0, 0.0)]
