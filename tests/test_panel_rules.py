"""Worked cases of the panel's cleaning and joining rules; all countries and numbers are made up."""

from __future__ import annotations

import math

import pytest

from alpenglow.operators import indicators as ind
from alpenglow.operators import participation as part
from alpenglow.operators import quality
from alpenglow.plans import panel
from alpenglow.sources.shapes import shape_code_repair
from alpenglow.sources.tables import SCHEMAS

SPINE = ("iso3 string, noc_code string, team_name string, year int, n_athletes bigint, gold bigint, "
         "silver bigint, bronze bigint, total_medals bigint")
PARTICIPATION = "noc_code string, year int, team_name string, n_athletes bigint, gold bigint, silver bigint, " \
                "bronze bigint, total_medals bigint"


def entry(noc="AAA", year=1994, season="Winter", name="A", team="Aland", medal=None):
    return (1, name, "M", None, team, noc, f"{year} Winter", year, season, "City", "Luge", "Luge 1", medal)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rollup_scope_labels_and_medals(spark):
    entries = [entry(name="A", medal="Gold"), entry(name="A", medal="Gold"), entry(name="a", team="Aland-1", medal="NA"),
               entry(name="B", team="Bland", medal="Silver"), entry(name="C", team="Bland", medal=""),
               entry(season="winter"), entry(season="Summer"), entry(year=1988), entry(year=2023), entry(noc=None),
               entry(noc="IOA"), entry(noc="AHO"), entry(noc="BBB", year=2022, team=None, medal="Bronze"),
               entry(noc="BBB", year=1992, team="Z", medal="gold")]
    out = part.participation_rollup(spark.createDataFrame(entries, SCHEMAS["athlete_entries"]))
    # Aland and Bland tie at two rows each: the smaller label wins
    assert rows(out) == [("AAA", 1994, "Aland", 4, 2, 1, 0, 3), ("BBB", 1992, "Z", 1, 0, 0, 0, 0),
                         ("BBB", 2022, None, 1, 0, 0, 1, 1)]


def test_spine_takes_the_first_source_and_merges_codes(spark):
    rollup = spark.createDataFrame([("OLD", 1994, None, 3, 1, 0, 0, 1), ("NEW", 1994, "New", 2, 0, 1, 0, 1),
                                    ("CCC", 1994, "C", 1, 0, 0, 0, 0)], PARTICIPATION)
    scraped = spark.createDataFrame([("CCC", 1994, "Page C", 9, 9, 9, 9, 27), ("CCC", 1998, "Page C", 5, 0, 0, 2, 2),
                                     ("OLD", 1998, "Old", 4, 0, 0, 0, 0)], PARTICIPATION)
    codes = spark.createDataFrame([("OLD", "NNN"), ("NEW", "NNN")], "noc_code string, iso3 string")
    merged = part.spine_source_rows(rollup, scraped, codes)
    assert rows(part.harmonised_spine(merged)) == [
        ("CCC", "CCC", "C", 1994, 1, 0, 0, 0, 0), ("CCC", "CCC", "Page C", 1998, 5, 0, 0, 2, 2),
        ("NNN", "NEW", "New", 1994, 5, 1, 1, 0, 2), ("NNN", "OLD", "Old", 1998, 4, 0, 0, 0, 0)]
    assert rows(part.crosswalk_collisions(merged)) == [("NNN", 1994, ["NEW", "OLD"], 2, 2)]


@pytest.fixture(scope="module")
def cleaned(spark):
    """A raw GDP table with one row for every filter, and the panel's countries."""
    raw = spark.createDataFrame([
        ("AAA", "Aland", 1992, 1.0), ("AAA", "Aland", 2022, None), ("AAA", "Aland", 1991, 1.0),
        ("AAA", "Aland", 2023, 1.0), ("OUT", "Outland", 2000, 1.0), ("AA", "Short", 2000, 1.0),
        ("XJA", "Aland", 2000, 1.0), ("BBB", "World", 2000, 1.0), ("BBB", "Floridaland", 2000, 1.0)],
        "iso3 string, country_name string, year int, gdp_usd double")
    spine = spark.createDataFrame([(c, c, c, 1994, 1, 0, 0, 0, 0) for c in ("AAA", "BBB", "XJA", "AA")], SPINE)
    return raw, spine


def test_cleaning_filters_and_their_report(cleaned):
    raw, spine = cleaned
    assert rows(ind.clean_indicator(raw, spine, 1992, 2022)) == [
        ("AAA", 1992, "Aland", 1.0), ("AAA", 2022, "Aland", None)]
    assert rows(ind.attrition_counts(raw, spine, 1992, 2022, "gdp")) == [
        ("gdp", 1, "aggregate_filter", 9, 4, 5), ("gdp", 2, "panel_country_filter", 5, 1, 4),
        ("gdp", 3, "year_range", 4, 2, 2), ("gdp", 4, "one_row_per_key", 2, 0, 2)]


def test_aggregates_are_told_from_countries(cleaned):
    raw, _ = cleaned
    reasons = {(r.iso3, r.country_name): r.reason for r in ind.aggregate_entity_screen(raw).collect()}
    assert reasons == {("AAA", "Aland"): None, ("OUT", "Outland"): None, ("AA", "Short"): "malformed_code",
                       ("XJA", "Aland"): "code_prefix", ("BBB", "World"): "name_keyword",
                       ("BBB", "Floridaland"): "name_keyword"}


def test_one_row_per_country_takes_the_larger_feature(spark, cleaned):
    raw = spark.createDataFrame([(1, "AAA", "Main", 2000, 5.0), (2, "AAA", "Isle", 2000, 7.0)],
                                "feature_id int, iso3 string, country_name string, year int, km3 double")
    kept = ind.clean_indicator(raw, cleaned[1], 1992, 2024, screen_aggregates=False, dedup_order=[raw.feature_id])
    assert [(r.country_name, r.km3) for r in kept.collect()] == [("Isle", 7.0)]


@pytest.fixture(scope="module")
def master(spark):
    spine = spark.createDataFrame([("AAA", "AAA", "A", 1994, 9, 1, 2, 0, 3), ("AAA", "AAA", "A", 1998, 9, 0, 0, 0, 0),
                                   ("BBB", "BBB", None, 1994, 1, 0, 0, 0, 0)], SPINE)
    gdp = spark.createDataFrame([("AAA", 1994, 1000.0, 10.0), ("AAA", 1998, 0.0, None)],
                                "iso3 string, year int, gdp_usd double, gdp_per_capita_usd double")
    people = spark.createDataFrame([("AAA", 1994, 2_000_000), ("AAA", 1998, 0)],
                                   "iso3 string, year int, population_total bigint")
    snow = spark.createDataFrame([("AAA", 1994, 5.0, 50.0), ("CCC", 1994, 1.0, 1.0)],
                                 "iso3 string, year int, snowfall_km3 double, snowfall_mm double")
    return panel.master_table(spine, gdp, people, snow)


def test_master_table_features(master):
    assert master.columns == panel.MASTER_COLUMNS
    found = {(r.country, r.year): r for r in master.collect()}
    a, zero, b = found["AAA", 1994], found["AAA", 1998], found["BBB", 1994]
    assert len(found) == 3
    assert (a.snowfall_total, a.snowfall_mean_gridcell, a.gdp, a.gdp_per_capita, a.population) == (
        5.0, 50.0, 1000.0, 10.0, 2_000_000)
    assert (a.won_any_medal, a.log_total_medals, a.medals_per_million) == (1, pytest.approx(math.log(4)), 1.5)
    assert (a.log_gdp, a.log_population) == (pytest.approx(3.0), pytest.approx(math.log10(2e6)))
    assert (zero.won_any_medal, zero.log_gdp, zero.log_population, zero.medals_per_million) == (0, None, None, None)
    assert (b.gdp, b.population, b.snowfall_total, b.log_total_medals) == (None, None, None, 0.0)


def test_modelling_sample_and_quality_reports(master):
    frame = panel.model_frame_from_master(master).collect()
    assert [(r.country, r.year_fe, r.total_medals, r.snowfall) for r in frame] == [("AAA", "1994", 3, 50.0)]
    missing = {r.column_name: (r.null_count, r.null_percent) for r in quality.missing_value_report(master).collect()}
    assert missing["gdp"] == (1, pytest.approx(100 / 3)) and missing["log_gdp"][0] == 2 and "year" not in missing
    by_country = {r.column_name: (r.null_rows, r.countries) for r in
                  quality.missing_by_entity(master, panel.SOURCE_NULL_COLUMNS).collect()}
    assert by_country == {"gdp": (1, ["BBB"]), "gdp_per_capita": (2, ["AAA", "BBB"]), "population": (1, ["BBB"]),
                          "snowfall_total": (2, ["AAA", "BBB"]), "snowfall_mean_gridcell": (2, ["AAA", "BBB"])}
    profile = quality.panel_profile(master, master.gdp > 0).first()
    assert tuple(profile) == (3, 2, 2, 1994, 1998, 2, pytest.approx(1 / 3), 1)


def test_outline_codes_fall_back_to_the_administrative_one(spark):
    shapes = spark.createDataFrame([(1, " abc ", "X", "ADM", "One"), (2, "-99", "X", " adm", "Two"),
                                    (3, "", "X", "ADM", "Three"), (4, "-1", "X", "ADM", "Four")],
                                   "feature_id int, iso_a3_eh string, iso_a3 string, adm0_a3 string, name string")
    assert [(r.code, r.patched) for r in shape_code_repair(shapes).orderBy("feature_id").collect()] == [
        ("ABC", False), ("ADM", True), ("ADM", True), ("ADM", True)]
