"""Participation tables: athlete roll-up, page-derived table, and the harmonised spine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXCLUDED_CODES = ("IOA", "AHO")
FIRST_YEAR, LAST_YEAR = 1992, 2022
MEDALS = ("Gold", "Silver", "Bronze")

PARTICIPATION_COLUMNS = ["noc_code", "year", "team_name", "n_athletes", "gold", "silver",
                         "bronze", "total_medals"]


def scope_filter(entries: DataFrame, season: str = "Winter", first_year: int = FIRST_YEAR,
                 last_year: int = LAST_YEAR, code: str = "noc",
                 excluded: tuple[str, ...] = EXCLUDED_CODES) -> DataFrame:
    """Winter editions in the year range, with a known code outside the excluded set."""
    return entries.filter((F.col("season") == season)
                          & F.col("year").between(first_year, last_year)
                          & F.col(code).isNotNull() & ~F.col(code).isin(*excluded))


def participation_rollup(entries: DataFrame) -> DataFrame:
    """One row per (committee, edition): modal team label, distinct athletes, medal rows.

    Entries are first counted per athlete and per team label in one pass, so only those counts
    are shuffled and a committee holding a large share of rows stays cheap.  Of equally frequent
    labels the lowest wins.  Medal counts count rows, as the results dump does; 'NA', empty and
    NULL medals count as none.
    """
    scoped = scope_filter(entries).withColumnRenamed("noc", "noc_code")
    keys, medals = ["noc_code", "year"], [m.lower() for m in MEDALS]
    counts = scoped.groupingSets([[*keys, "name"], [*keys, "team"]], *keys, "name", "team").agg(
        F.grouping("name").alias("_label"), F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("medal") == m).alias(m.lower()) for m in MEDALS])
    label = F.col("_label") == 1
    agg = counts.groupBy(*keys).agg(
        F.min(F.when(label & F.col("team").isNotNull(), F.struct(-F.col("_n"), "team")))["team"].alias("team_name"),
        F.count_if(~label & F.col("name").isNotNull()).alias("n_athletes"),
        *[F.coalesce(F.sum(F.when(label, F.col(m))), F.lit(0)).alias(m) for m in medals])
    return agg.select("noc_code", "year", "team_name", "n_athletes", "gold", "silver", "bronze",
                      (F.col("gold") + F.col("silver") + F.col("bronze")).alias("total_medals"))


def reconcile_medals(entries: DataFrame, rollup: DataFrame, scraped: DataFrame) -> DataFrame:
    """Medals per committee and edition by athlete entry, by event and on edition pages.

    Entries count a team medal once per member, events and pages once per team; a gap between
    these two shows a break in the medal series.
    """
    won = F.when(F.col("medal").isin(*MEDALS), F.struct("sport", "event", "medal"))
    events = scope_filter(entries).groupBy(F.col("noc").alias("noc_code"), "year").agg(
        F.count_distinct(won).alias("event_medals"))
    by_entry = rollup.join(events, ["noc_code", "year"]).select(
        "noc_code", "year", F.col("n_athletes").alias("entry_athletes"),
        F.col("total_medals").alias("entry_medals"), "event_medals")
    by_page = scraped.select("noc_code", "year", F.col("n_athletes").alias("page_athletes"),
                             F.col("total_medals").alias("page_medals"), F.lit(True).alias("_page"))
    gap = F.col("event_medals") - F.col("page_medals")
    status = (F.when(F.col("_page").isNull(), "entries_only")
              .when(F.col("event_medals").isNull(), "pages_only")
              .when(gap == 0, "equal").otherwise("different"))
    return by_entry.join(by_page, ["noc_code", "year"], "full").select(
        "noc_code", "year", "entry_athletes", "entry_medals", "event_medals",
        F.col("page_athletes").cast("bigint").alias("page_athletes"),
        F.col("page_medals").cast("bigint").alias("page_medals"),
        gap.cast("bigint").alias("medal_gap"), status.alias("status"))


def match_aliases(df: DataFrame, aliases: DataFrame, name: str = "name") -> DataFrame:
    """Exact name -> committee code lookup; names without an alias are dropped."""
    a = aliases.select(F.col("alias").alias(name), "noc_code")
    return df.join(a, name, "inner")


def participant_list(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Participant rows per (edition, committee); the last item in page order wins."""
    items = match_aliases(items, aliases)
    best = items.groupBy("edition_year", "noc_code").agg(
        F.max_by(F.struct("name", "n_athletes"), "item_index").alias("_b"))
    return best.select("edition_year", "noc_code", F.col("_b.name").alias("team_name"),
                       F.col("_b.n_athletes").alias("n_athletes"))


def matched_medal_rows(medals: DataFrame, aliases: DataFrame) -> DataFrame:
    """Medal-table rows matched to codes; two rows on one code in a year keep the last."""
    rows = match_aliases(medals, aliases)
    best = rows.groupBy("edition_year", "noc_code").agg(
        F.max_by(F.struct("gold", "silver", "bronze", "total"), "row_number").alias("_b"))
    return best.select("edition_year", "noc_code", "_b.gold", "_b.silver", "_b.bronze",
                       F.col("_b.total").alias("total_medals"))


def winners_missing_from_list(medals: DataFrame, items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Matched medal winners absent from a year's participant list (years with a list)."""
    plist = participant_list(items, aliases)
    years = plist.select("edition_year").distinct()
    medals = matched_medal_rows(medals, aliases).join(years, "edition_year", "left_semi")
    return (medals.join(plist, ["edition_year", "noc_code"], "left_anti")
            .select("edition_year", "noc_code", "total_medals"))


def scraped_participation(medals: DataFrame, items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Page-derived participation in the roll-up's schema.

    Starts from the participant list, backfills medal winners missing from it with the code
    as team name and 0 athletes, and attaches medal counts (0 for committees without).
    Years without participant rows are skipped.
    """
    plist = participant_list(items, aliases)
    missing = winners_missing_from_list(medals, items, aliases).select(
        "edition_year", "noc_code", F.col("noc_code").alias("team_name"),
        F.lit(0).cast("bigint").alias("n_athletes"))
    people = plist.unionByName(missing)
    medals = matched_medal_rows(medals, aliases)
    joined = people.join(medals, ["edition_year", "noc_code"], "left")
    out = joined.select(
        "noc_code", F.col("edition_year").alias("year"), "team_name", "n_athletes",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("gold", "silver", "bronze", "total_medals")])
    return out.filter(F.col("year").between(FIRST_YEAR, LAST_YEAR)
                      & ~F.col("noc_code").isin(*EXCLUDED_CODES))


def priority_union(sources: list[DataFrame], keys: list[str]) -> DataFrame:
    """Append sources in priority order; on a shared key only the earliest source's row stays.

    Adds ``source_rank`` (1 = first).  Each later source is anti-joined against the union of
    the earlier ones' keys, so no window over the whole union is needed.
    """
    out = sources[0].withColumn("source_rank", F.lit(1))
    seen = sources[0].select(*keys)
    for rank, src in enumerate(sources[1:], start=2):
        fresh = src.join(seen, keys, "left_anti").withColumn("source_rank", F.lit(rank))
        out = out.unionByName(fresh)
        seen = seen.unionByName(src.select(*keys))
    return out


def crosswalk_codes(df: DataFrame, crosswalk: DataFrame, code: str = "noc_code",
                    out: str = "iso3") -> DataFrame:
    """Map a committee code to a country code, many to one; unknown codes map to themselves."""
    cw = crosswalk.select(F.col("noc_code").alias("_cw_code"),
                                      F.col("iso3").alias("_cw_iso3"))
    j = df.join(cw, F.col(code) == F.col("_cw_code"), "left")
    return j.withColumn(out, F.coalesce(F.col("_cw_iso3"), F.col(code))).drop("_cw_code",
                                                                              "_cw_iso3")


def spine_source_rows(rollup: DataFrame, scraped: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Rows feeding the spine: source priority applied and codes mapped to iso3."""
    merged = priority_union([rollup.select(*PARTICIPATION_COLUMNS),
                             scraped.select(*PARTICIPATION_COLUMNS)], ["noc_code", "year"])
    return crosswalk_codes(merged, crosswalk)


def harmonised_spine(rows: DataFrame) -> DataFrame:
    """One row per (iso3, year): first labels by (source rank, code), summed measures."""
    order = F.struct("source_rank", "noc_code")

    def first_non_null(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    agg = rows.groupBy("iso3", "year").agg(
        first_non_null("noc_code").alias("noc_code"),
        first_non_null("team_name").alias("team_name"),
        *[F.sum(c).cast("bigint").alias(c)
          for c in ("n_athletes", "gold", "silver", "bronze", "total_medals")])
    return agg.select("iso3", "noc_code", "team_name", "year", "n_athletes", "gold", "silver",
                      "bronze", "total_medals")


def crosswalk_collisions(rows: DataFrame) -> DataFrame:
    """Country-years built from two or more committee rows."""
    agg = rows.groupBy("iso3", "year").agg(
        F.array_sort(F.collect_set("noc_code")).alias("noc_codes"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("total_medals").cast("bigint").alias("total_medals"))
    return agg.filter(F.col("n_rows") >= 2)


def unmatched_team_names(medals: DataFrame, items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cleaned page names that equal no alias, with their number of occurrences."""
    medal = medals.select("edition_year", F.lit("medal_table").alias("where"),
                                           "name")
    listed = items.select("edition_year",
                                             F.lit("participants").alias("where"), "name")
    names = medal.unionByName(listed)
    a = aliases.select(F.col("alias").alias("name"))
    return (names.join(a, "name", "left_anti")
            .groupBy("edition_year", "where", "name")
            .agg(F.count(F.lit(1)).alias("occurrences")))
