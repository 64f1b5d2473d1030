"""Indicator tables: latest fetched value, aggregate screening, and the cleaners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GDP = "GDP.CUR.USD"
GDP_PER_HEAD = "GDP.PCAP.USD"
POPULATION = "POP.TOTAL"

# Two-character code prefixes the statistics source uses for aggregates (world, income
# groups, regions, lending groups).
AGGREGATE_PREFIXES = ("XJ", "XL", "XM", "XN", "XO", "XP", "XQ", "XR", "XS", "XU", "XY", "ZB",
                      "ZF", "ZG", "ZH", "ZI", "ZJ", "ZQ", "ZT", "ZW", "OE", "EU", "V1", "V2",
                      "V3", "V4")
# Lower-case substrings of aggregate names; plain substrings, so real names can match.
AGGREGATE_KEYWORDS = ("world", "income", "oecd", "euro", "region", "blend", "ida", "ibrd",
                      "ifc", "miga", "small states", "fragile", "heavily indebted",
                      "least developed", "sub-saharan", "latin america", "east asia",
                      "south asia", "middle east", "north africa", "pacific", "caribbean",
                      "central europe", "balkans", "developing", "emerging",
                      "advanced economies")


def latest_records(records: DataFrame, indicators: list[str]) -> DataFrame:
    """Per (indicator, iso3, year) the record of the latest fetch, then larger page_id, then
    larger position, even when its value is NULL.  Records without iso3 are dropped."""
    r = records.filter(F.col("indicator").isin(*indicators) & F.col("iso3").isNotNull())
    order = F.struct("fetched_at", "page_id", "position")
    best = r.groupBy("indicator", "iso3", "year").agg(
        F.max_by(F.struct("country_name", "value"), order).alias("_b"))
    return best.select("indicator", "iso3", "year", F.col("_b.country_name").alias("country_name"),
                       F.col("_b.value").alias("value"))


def gdp_raw(records: DataFrame) -> DataFrame:
    """Total GDP and GDP per head side by side; the name comes from the total-GDP record."""
    order = F.struct("fetched_at", "page_id", "position")
    newest = {kind: F.max_by(F.struct("country_name", "value"),
                             F.when(F.col("indicator") == kind, order))
              for kind in (GDP, GDP_PER_HEAD)}
    both = (records.filter(F.col("indicator").isin(GDP, GDP_PER_HEAD) & F.col("iso3").isNotNull())
            .groupBy("iso3", "year")
            .agg(newest[GDP].alias("_total"), newest[GDP_PER_HEAD].alias("_head")))
    return both.select("iso3", "_total.country_name", "year", F.col("_total.value").alias("gdp_usd"),
                       F.col("_head.value").alias("gdp_per_capita_usd"))


def revision_audit(records: DataFrame) -> DataFrame:
    """How repeated fetches changed each (indicator, iso3, year) figure.

    ``value_lost`` marks figures whose newest record has no value although an earlier one had.
    """
    order = F.struct("fetched_at", "page_id", "position")
    with_value = F.when(F.col("value").isNotNull(), order)
    out = records.filter("iso3 is not null").groupBy("indicator", "iso3", "year").agg(
        F.count(F.lit(1)).alias("n_records"), F.count("value").alias("n_values"),
        F.min_by("value", with_value).alias("first_value"),
        F.max_by("value", with_value).alias("latest_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.max_by(F.struct("value"), order).alias("_newest"))
    first, latest = F.col("first_value"), F.col("latest_value")
    change = F.when(first != 0, 100 * (latest - first) / F.abs(first))
    lost = F.col("_newest.value").isNull() & (F.col("n_values") > 0)
    return out.withColumn("change_percent", change).withColumn("value_lost", lost).drop("_newest")


def population_raw(records: DataFrame) -> DataFrame:
    """Latest population per (iso3, year), truncated toward zero to a whole number."""
    latest = latest_records(records, [POPULATION])
    pop = F.when(F.col("value").isNotNull() & ~F.isnan("value"),
                 (F.col("value")).try_cast("bigint"))
    return latest.select("iso3", "country_name", "year", pop.alias("population_total"))


def aggregate_reason(iso3: Column | str = "iso3", name: Column | str = "country_name") -> Column:
    """'malformed_code', 'code_prefix', 'name_keyword' or NULL for a country."""
    code = F.col(iso3) if isinstance(iso3, str) else iso3
    nm = F.lower(F.col(name) if isinstance(name, str) else name)
    malformed = code.isNull() | (F.length(code) != 3)
    prefix = F.substring(code, 1, 2).isin(*AGGREGATE_PREFIXES)
    keyword = F.lit(False)
    for k in AGGREGATE_KEYWORDS:
        keyword = keyword | F.coalesce(F.contains(nm, F.lit(k)), F.lit(False))
    return (F.when(malformed, "malformed_code").when(prefix, "code_prefix")
            .when(keyword, "name_keyword"))


def aggregate_entity_screen(records: DataFrame) -> DataFrame:
    """Every distinct (iso3, country_name) reported, classified as country or aggregate."""
    pairs = records.select("iso3", "country_name").distinct()
    reason = aggregate_reason()
    return pairs.select("iso3", "country_name", reason.isNotNull().alias("is_aggregate"),
                        reason.alias("reason"))


def _panel_codes(spine: DataFrame) -> DataFrame:
    return spine.select("iso3").distinct()


def clean_indicator(raw: DataFrame, spine: DataFrame, first_year: int, last_year: int,
                    screen_aggregates: bool = True,
                    dedup_order: list[Column] | None = None) -> DataFrame:
    """Shared cleaning chain: aggregate filter, panel-country semi-join, year range, one row
    per (iso3, year).  ``dedup_order`` chooses the kept row (the largest wins)."""
    df = raw
    if screen_aggregates:
        df = df.filter(aggregate_reason().isNull())
    df = df.join(_panel_codes(spine), "iso3", "left_semi")
    df = df.filter(F.col("year").between(first_year, last_year))
    cols = [c for c in df.columns if c not in ("iso3", "year")]
    order = F.struct(*(dedup_order or [F.lit(0)]))
    best = df.groupBy("iso3", "year").agg(F.max_by(F.struct(*cols), order).alias("_b"))
    return best.select("iso3", "year", *[F.col(f"_b.{c}").alias(c) for c in cols])


def attrition_counts(raw: DataFrame, spine: DataFrame, first_year: int, last_year: int,
                     source: str, screen_aggregates: bool = True) -> DataFrame:
    """Rows before, dropped and kept at each step of :func:`clean_indicator`, one pass."""
    codes = _panel_codes(spine).withColumn("_in_panel", F.lit(True))
    df = raw.join(codes, "iso3", "left")
    not_agg = aggregate_reason().isNull() if screen_aggregates else F.lit(True)
    s1 = not_agg
    s2 = s1 & F.col("_in_panel").isNotNull()
    s3 = s2 & F.col("year").between(first_year, last_year)
    key = F.when(s3, F.struct("iso3", "year"))
    agg = df.agg(F.count(F.lit(1)).alias("n0"), F.count_if(s1).alias("n1"),
                 F.count_if(s2).alias("n2"), F.count_if(s3).alias("n3"),
                 F.count_distinct(key).alias("n4"))
    steps = [(1, "aggregate_filter", "n0", "n1"), (2, "panel_country_filter", "n1", "n2"),
             (3, "year_range", "n2", "n3"), (4, "one_row_per_key", "n3", "n4")]
    if not screen_aggregates:
        steps = [(2, "panel_country_filter", "n0", "n2"), (3, "year_range", "n2", "n3"),
                 (4, "one_row_per_key", "n3", "n4")]
    parts = [agg.select(F.lit(source).alias("source"), F.lit(step).alias("step"),
                        F.lit(name).alias("step_name"), F.col(b).alias("rows_before"),
                        (F.col(b) - F.col(a)).alias("dropped"), F.col(a).alias("kept"))
             for step, name, b, a in steps]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
