"""Region files, revision audit and medal reconciliation on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from alpenglow.operators import indicators, participation
from alpenglow.sources.region_files import region_lookup

DAY = [dt.datetime(2024, 1, d) for d in range(1, 5)]


def test_newest_region_record_wins(spark):
    old = 'NOC,region,notes\rAAA,Old,\rBBB,"East, ""Far""\r\nside",x,surplus\rCCC,Only'
    new = "NOC,region,notes\r\nAAA,First,\r\n\r\nAAA, Åland ,n\r\nDDD,NA,\r\n,Lost,\r\n"
    files = spark.createDataFrame([(2, DAY[0], old), (1, DAY[1], new), (3, DAY[2], "")],
                                  "file_id bigint, stored_at timestamp, content string")
    assert {tuple(r) for r in region_lookup(files).collect()} == {
        ("AAA", " Åland ", "n", 1), ("BBB", 'East, "Far"\r\nside', "x", 2),
        ("CCC", "Only", None, 2), ("DDD", None, None, 1)}


def test_long_quoted_field(spark):
    text = 'a""b,' * 50_000
    files = spark.createDataFrame([(1, DAY[0], f'NOC,region,notes\nAAA,R,"{text}"\n')],
                                  "file_id bigint, stored_at timestamp, content string")
    assert region_lookup(files).first()["notes"] == text.replace('""', '"')


def test_revisions_and_gdp_take_the_newest_record(spark):
    gdp, head = indicators.GDP, indicators.GDP_PER_HEAD
    rows = [(gdp, "AAA", 2000, DAY[1], 1, 0, "New", 150.0), (gdp, "AAA", 2000, DAY[0], 9, 0, "A", 100.0),
            (gdp, "BBB", 2000, DAY[0], 1, 1, "B", 5.0), (gdp, "BBB", 2000, DAY[2], 2, 0, "B", None),
            (head, "CCC", 2001, DAY[0], 3, 0, "C", 0.0), (gdp, None, 2000, DAY[0], 1, 2, "D", 1.0)]
    records = spark.createDataFrame(rows, "indicator string, iso3 string, year int, fetched_at "
                                          "timestamp, page_id bigint, position int, "
                                          "country_name string, value double")
    audit = {r["iso3"]: tuple(r)[3:] for r in indicators.revision_audit(records).collect()}
    assert audit == {"AAA": (2, 2, 100.0, 150.0, 100.0, 150.0, 50.0, False),
                     "BBB": (2, 1, 5.0, 5.0, 5.0, 5.0, 0.0, True),
                     "CCC": (1, 1, 0.0, 0.0, 0.0, 0.0, None, False)}
    assert {tuple(r) for r in indicators.gdp_raw(records).collect()} == {
        ("AAA", "New", 2000, 150.0, None), ("BBB", "B", 2000, None, None),
        ("CCC", None, 2001, None, 0.0)}


def test_medal_sources(spark):
    entry = "name string, team string, noc string, year int, season string, sport string, " \
            "event string, medal string"
    rows = [("p", "A", "AAA", 1994, "Winter", "Luge", "Pairs", "Gold"),
            ("q", "A", "AAA", 1994, "Winter", "Luge", "Pairs", "Gold"),
            ("r", "B", "BBB", 1994, "Winter", "Luge", "Pairs", "NA")]
    entries = spark.createDataFrame(rows, entry)
    pages = spark.createDataFrame([("AAA", 1994, 2, 3), ("CCC", 1994, 4, 0)],
                                  "noc_code string, year int, n_athletes bigint, total_medals bigint")
    rollup = participation.participation_rollup(entries)
    got = {tuple(r) for r in participation.reconcile_medals(entries, rollup, pages).collect()}
    assert got == {("AAA", 1994, 2, 2, 1, 2, 3, -2, "different"),
                   ("BBB", 1994, 1, 0, 0, None, None, None, "entries_only"),
                   ("CCC", 1994, None, None, None, 4, 0, None, "pages_only")}
