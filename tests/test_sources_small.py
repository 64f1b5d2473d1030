"""Page extraction, grid statistics and shape handling on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from alpenglow.functions.columns import cell_area_km2
from alpenglow.operators import raster
from alpenglow.sources import indicator_pages, shapes

# made-up page bodies for the test
GOOD = json.dumps([{"page": 1, "pages": 1}, [
    {"country": {"id": "AA", "value": "Aland"}, "countryiso3code": "AAA", "date": "2001",
     "value": 12.5},
    {"country": {"id": "BB", "value": "Bland"}, "countryiso3code": "", "date": "2002",
     "value": " 7 "},
    {"country": {"id": "CC", "value": "Cland"}, "countryiso3code": "CCC", "date": "20x3",
     "value": 1},
    {"country": {"id": "DD", "value": "Dland"}, "countryiso3code": "DDD", "date": "2004",
     "value": "n/a"}]])
PAGES = [(1, GOOD), (2, '[{"message": [{"id": "120"}]}]'), (3, '[{"page": 1}, null]'),
         (4, '[{"page": 1}, [{"countryiso3code": "X'), (5, '[{"page": 1}, []]')]


@pytest.fixture(scope="module")
def api_pages(spark):
    rows = [(i, "GDP.CUR.USD", 1, "u", dt.datetime(2024, 1, i), b) for i, b in PAGES]
    return spark.createDataFrame(rows, "page_id bigint, indicator string, page int, "
                                       "request_url string, fetched_at timestamp, body string")


def test_flatten_and_quarantine(api_pages):
    rows = {r["position"]: r for r in indicator_pages.flatten_indicator_pages(api_pages).collect()}
    assert set(rows) == {0, 1, 3}
    assert rows[0]["iso3"] == "AAA" and rows[0]["value"] == 12.5 and rows[0]["year"] == 2001
    assert rows[1]["iso3"] == "BB" and rows[1]["value"] == 7.0
    assert rows[3]["value"] is None
    q = {r["page_id"]: r["reason"] for r in
         indicator_pages.quarantine_indicator_pages(api_pages).collect()}
    assert q == {2: "error", 3: "no_records", 4: "malformed", 5: "no_records"}


@pytest.mark.parametrize(("body", "reason"), [
    ('[{"page": 1}, [%s], 3]', None),
    ("[null, [%s]]", None),
    (' [{"page": 1}, [%s]] ', None),
    ('[{"page": 1}, %s]', "no_records"),
    ('[{"page": 1}, [%s, 5]]', "no_records"),
    ('[{"page": 1}, [%s]] and more', "malformed"),
    ('{"page": %s}', "error"),
    ("[%s]", "error"),
    ("", "malformed"),
])
def test_every_page_gives_records_or_a_reason(api_pages, body, reason):
    # made-up page shapes
    record = '{"countryiso3code": "AAA", "date": "2001", "value": 1}'
    page = api_pages.limit(1).withColumn("body", F.lit(body.replace("%s", record)))
    rows = indicator_pages.flatten_indicator_pages(page).count()
    reasons = [r["reason"] for r in indicator_pages.quarantine_indicator_pages(page).collect()]
    assert (rows, reasons) == ((1, []) if reason is None else (0, [reason]))


# a made-up encyclopedia page: schedule table, medal table with a tie row, a three-number
# row, a footnote mark, a totals row, then the participant list
HTML = """<html><table class="schedule"><tr><th>Day</th><th>Gold</th></tr></table>
<table class="wikitable sortable"><tr><th>Rank</th><th>Nation</th><th>Gold</th><th>Silver</th>
<th>Bronze</th><th>Total</th></tr>
<tr><td>1</td><td><a href="/a">Norland</a>*</td><td>5</td><td>2</td><td>1</td><td>8</td>
<tr><td><a href="/b">Sudmark</a>[a]</td><td>5</td><td>2</td><td>1</td><td>8</td></tr>
<tr><td>&nbsp;<a href="/c">Ostmark</a></td><td>1</td><td>1</td><td>0</td></tr>
<tr><td colspan="2">Totals (3 entries)</td><td>11</td><td>5</td><td>2</td><td>18</td></tr>
</table><h2>Participating National Olympic Committees</h2><ul>
<li><a href="/a">Norland</a> (40)<li>Sudmark (12)</li><li>Nobody (0)</li><li>Ostmark*(3)</li>
</ul><h2>Other</h2><ul><li>Late (5)</li></ul></html>"""


def test_cell_area_values(spark):
    r = spark.createDataFrame([(0.0,), (60.0,)], "lat double").select(
        cell_area_km2("lat").alias("a")).collect()
    assert r[0]["a"] == pytest.approx(123.643117, abs=1e-6)
    assert r[1]["a"] == pytest.approx(61.821559, abs=1e-6)


def test_constant_field_gives_constant_depth(spark):
    square = [[[[-10.0, -10.0], [10.0, -10.0], [10.0, 10.0], [-10.0, 10.0], [-10.0, -10.0]],
               [[-2.05, -2.05], [2.05, -2.05], [2.05, 2.05], [-2.05, 2.05], [-2.05, -2.05]]]]
    shp = spark.createDataFrame([(1, "AAA", "AAA", "AAA", "A", square)],
                                "feature_id bigint, iso_a3_eh string, iso_a3 string, "
                                "adm0_a3 string, name string, "
                                "geometry array<array<array<array<double>>>>")
    cells = [(lat / 10.0, (lon / 10.0) % 360.0) for lat in range(-95, 96, 10)
             for lon in range(-95, 96, 10)]
    rows = [(dt.datetime(2001, m, 1), la, lo, 0.01) for m in range(1, 13) for la, lo in cells]
    grid = spark.createDataFrame(rows, "valid_time timestamp_ntz, latitude double, "
                                       "longitude double, sf double")
    codes = shapes.shape_code_repair(shp)
    mask = raster.cell_zone_mask(grid, shp, codes)
    inside = {(r["latitude"], r["longitude"]) for r in mask.collect()}
    assert (0.5, 0.5) not in inside and (-0.5, 359.5) not in inside
    assert (5.5, 355.5) in inside and len(inside) == 400 - 16
    area = raster.zone_land_area(mask)
    panel_rows = raster.snowfall_zonal_panel(grid, mask, area, codes).collect()
    assert len(panel_rows) == 1 and panel_rows[0]["snowfall_mm"] == pytest.approx(120.0)
