"""Stored pages are parsed once, and of an edition's revisions only the latest."""

import pytest

from alpenglow.sources import indicator_pages
from alpenglow.sources.tables import SCHEMAS


@pytest.mark.parametrize("parse, table, parser", [
    (indicator_pages.flatten_indicator_pages, "indicator_pages", "from_json")])
def test_no_filter_parses_pages(spark, tmp_path, parse, table, parser):
    spark.createDataFrame([], SCHEMAS[table]).write.parquet(str(tmp_path / table))
    pages = spark.read.schema(SCHEMAS[table]).parquet(str(tmp_path / table))
    plan = parse(pages)._jdf.queryExecution().optimizedPlan().toString()
    assert parser in plan
    assert not [line for line in plan.splitlines() if "Filter (" in line and parser in line]
