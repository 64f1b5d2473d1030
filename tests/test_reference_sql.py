"""Spark jobs against their DuckDB reference statements on the generated tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from alpenglow.plans import graph, models, panel, summaries
from alpenglow.plans.reference_sql import available, reference_sql

TABLES = ["athlete_entries", "indicator_pages", "edition_pages", "snow_grid", "country_shapes",
          "noc_crosswalk", "team_aliases"]
JOBS = {}
for module in (panel, summaries, models, graph):
    for name in available():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _rounded(row):
    return tuple(round(x, 6) if isinstance(x, float) else x for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    ref = con.execute(reference_sql(name))
    cols = [d[0] for d in ref.description]
    want = sorted((_norm(tuple(r)) for r in ref.fetchall()), key=lambda r: _key(_rounded(r)))
    df = JOBS[name](spark, folder)
    assert df.columns == cols
    got = sorted((_norm(tuple(r)) for r in df.collect()), key=lambda r: _key(_rounded(r)))
    assert len(got) == len(want)
    for g_row, w_row in zip(got, want):
        assert _same(g_row, w_row), (g_row, w_row)
