"""Raw tables -> cleaned sources -> the country-by-edition master table.

:class:`PanelBuild` writes each stage once as a table and hands it to the stages behind it; jobs of
one session share it.  Stages without a table of their own stay lazy plans.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alpenglow.functions.columns import flag, log10_positive, log1p_col, per_million
from alpenglow.operators import indicators as ind
from alpenglow.operators import participation as part
from alpenglow.operators import names, quality, raster
from alpenglow.runtime import stored_folder
from alpenglow.sources import edition_pages, grid, indicator_pages, region_files, shapes
from alpenglow.sources.tables import read_table
from alpenglow.store import TableStore, folder_state

GDP_YEARS = (1992, 2022)
POPULATION_YEARS = (1992, 2024)
SNOWFALL_YEARS = (1992, 2024)
MODEL_COLUMNS = ["total_medals", "log_total_medals", "snowfall", "log_gdp", "log_population",
                 "won_any_medal", "year_fe", "country"]
MASTER_COLUMNS = ["country", "noc_code", "team_name", "year", "n_athletes", "gold", "silver",
                  "bronze", "total_medals", "snowfall_total", "snowfall_mean_gridcell", "gdp",
                  "gdp_per_capita", "population", "won_any_medal", "log_total_medals",
                  "log_gdp", "log_population", "medals_per_million"]
SOURCE_NULL_COLUMNS = ["gdp", "gdp_per_capita", "population", "snowfall_total",
                       "snowfall_mean_gridcell"]


def master_table(spine: DataFrame, gdp: DataFrame, population: DataFrame,
                 snowfall: DataFrame) -> DataFrame:
    """Left-join the three cleaned sources onto the spine and derive the model features."""
    g = gdp.select("iso3", "year", F.col("gdp_usd").alias("gdp"),
                   F.col("gdp_per_capita_usd").alias("gdp_per_capita"))
    p = population.select("iso3", "year", F.col("population_total").alias("population"))
    s = snowfall.select("iso3", "year", F.col("snowfall_km3").alias("snowfall_total"),
                        F.col("snowfall_mm").alias("snowfall_mean_gridcell"))
    j = (spine.join(g, ["iso3", "year"], "left").join(p, ["iso3", "year"], "left")
         .join(s, ["iso3", "year"], "left"))
    return j.select(
        F.col("iso3").alias("country"), "noc_code", "team_name", "year", "n_athletes", "gold",
        "silver", "bronze", "total_medals", "snowfall_total", "snowfall_mean_gridcell", "gdp",
        "gdp_per_capita", "population",
        flag(F.col("total_medals") > 0).alias("won_any_medal"),
        log1p_col("total_medals").alias("log_total_medals"),
        log10_positive("gdp").alias("log_gdp"),
        log10_positive("population").alias("log_population"),
        per_million("total_medals", "population").alias("medals_per_million"))


def model_columns(master: DataFrame) -> DataFrame:
    """Targets and predictors of every model, derived from the master table."""
    return master.select(
        "country", "year", F.col("year").cast("string").alias("year_fe"), "total_medals",
        log1p_col("total_medals").alias("log_total_medals"),
        F.col("snowfall_mean_gridcell").alias("snowfall"), "log_gdp", "log_population",
        flag(F.col("total_medals") > 0).alias("won_any_medal"))


def model_frame_from_master(master: DataFrame) -> DataFrame:
    """Complete-case modelling sample: one row per master row complete in the model columns."""
    cols = model_columns(master)
    return quality.complete_cases(cols, MODEL_COLUMNS).select(
        "country", "year", "year_fe", "total_medals", "log_total_medals", "snowfall", "log_gdp",
        "log_population", "won_any_medal")


class PanelBuild:
    """Every panel stage for one folder of raw tables, computed when first asked for.

    With ``resume``, a stage whose stored table is newer than those it is made from is reused.
    """

    def __init__(self, spark: SparkSession, root: str, store: TableStore | None = None,
                 resume: bool = False):
        self.spark = spark
        self.root = root
        self.store = store or TableStore(spark, f"{stored_folder(spark)}/panel-{uuid.uuid4().hex}")
        self.resume = resume
        self.drops: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def stage(self, name: str, compute: Callable[[], DataFrame], inputs: tuple[str, ...] = ()) -> DataFrame:
        if self.resume and self.store.is_current(name, inputs):
            return self.store.reuse(name)
        return self.store.put(name, compute())

    # ---- participation -------------------------------------------------------------
    @cached_property
    def rollup(self) -> DataFrame:
        return self.stage("participation_raw", lambda: part.participation_rollup(
            self.table("athlete_entries")))

    @cached_property
    def pages(self) -> DataFrame:
        return self.table("edition_pages")

    @cached_property
    def medal_rows(self) -> DataFrame:
        """Medal tables of the latest edition pages; each page is parsed once."""
        return self.stage("medal_rows", lambda: edition_pages.medal_table_rows(self.pages))

    @cached_property
    def listed(self) -> DataFrame:
        """Participant lists of the latest edition pages."""
        return self.stage("participant_rows", lambda: edition_pages.participant_items(self.pages))

    @cached_property
    def aliases(self) -> DataFrame:
        return self.table("team_aliases")

    @cached_property
    def scraped(self) -> DataFrame:
        medals, items = self.medal_rows, self.listed
        return self.stage("scraped_participation_raw", lambda: part.scraped_participation(
            medals, items, self.aliases), ("medal_rows", "participant_rows"))

    @cached_property
    def spine_rows(self) -> DataFrame:
        return part.spine_source_rows(self.rollup, self.scraped, self.table("noc_crosswalk"))

    @cached_property
    def spine(self) -> DataFrame:
        rows = self.spine_rows
        return self.stage("participation_clean", lambda: part.harmonised_spine(rows),
                          ("participation_raw", "scraped_participation_raw"))

    # ---- indicators ----------------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        return indicator_pages.flatten_indicator_pages(self.table("indicator_pages"))

    @cached_property
    def gdp_raw(self) -> DataFrame:
        return self.stage("gdp_raw", lambda: ind.gdp_raw(self.records))

    @cached_property
    def population_raw(self) -> DataFrame:
        return self.stage("population_raw", lambda: ind.population_raw(self.records))

    def cleaned(self, source: str, raw: DataFrame, years: tuple[int, int], columns: list[str],
                **options) -> DataFrame:
        """A source after all cleaning filters, next to a table of the rows each filter dropped."""
        spine, inputs = self.spine, (f"{source}_raw", "participation_clean")
        screen = options.get("screen_aggregates", True)
        self.drops[source] = self.stage(f"{source}_dropped", lambda: ind.attrition_counts(
            raw, spine, *years, source=source, screen_aggregates=screen), inputs)
        return self.stage(f"{source}_clean", lambda: ind.clean_indicator(
            raw, spine, *years, **options).select("iso3", "country_name", "year", *columns), inputs)

    @cached_property
    def gdp_clean(self) -> DataFrame:
        return self.cleaned("gdp", self.gdp_raw, GDP_YEARS, ["gdp_usd", "gdp_per_capita_usd"])

    @cached_property
    def population_clean(self) -> DataFrame:
        return self.cleaned("population", self.population_raw, POPULATION_YEARS, ["population_total"])

    # ---- snowfall ------------------------------------------------------------------
    @cached_property
    def grid(self) -> DataFrame:
        return self.table("snow_grid")

    @cached_property
    def shapes(self) -> DataFrame:
        return self.table("country_shapes")

    @cached_property
    def shape_codes(self) -> DataFrame:
        return shapes.shape_code_repair(self.shapes)

    @cached_property
    def mask(self) -> DataFrame:
        return raster.cell_zone_mask(self.grid, self.shapes, self.shape_codes)

    @cached_property
    def zone_area(self) -> DataFrame:
        return raster.zone_land_area(self.mask)

    @cached_property
    def snowfall_raw(self) -> DataFrame:
        return self.stage("snowfall_raw", lambda: raster.snowfall_zonal_panel(
            self.grid, self.mask, self.zone_area, self.shape_codes))

    @cached_property
    def snowfall_clean(self) -> DataFrame:
        return self.cleaned("snowfall", self.snowfall_raw, SNOWFALL_YEARS, ["snowfall_km3", "snowfall_mm"],
                            screen_aggregates=False, dedup_order=[F.col("feature_id")])

    # ---- integration ---------------------------------------------------------------
    @cached_property
    def master(self) -> DataFrame:
        parts = self.spine, self.gdp_clean, self.population_clean, self.snowfall_clean
        return self.stage("master", lambda: master_table(*parts), (
            "participation_clean", "gdp_clean", "population_clean", "snowfall_clean"))

    @cached_property
    def model_frame(self) -> DataFrame:
        """The modelling sample, stored for the fits' many passes, and the count of rows it leaves out."""
        master = self.master
        cols = model_columns(master)
        kept = cols.agg(F.count(F.lit(1)).alias("b"),
                        F.count_if(quality.complete_condition(cols, MODEL_COLUMNS)).alias("k"))
        self.drops["model"] = self.stage("model_dropped", lambda: kept.select(
            F.lit("model").alias("source"), F.lit(1).alias("step"),
            F.lit("complete_cases").alias("step_name"), F.col("b").alias("rows_before"),
            (F.col("b") - F.col("k")).alias("dropped"), F.col("k").alias("kept")), ("master",))
        return self.stage("model_frame", lambda: model_frame_from_master(master), ("master",))

    @property
    def attrition(self) -> DataFrame:
        """Rows before, dropped and kept at each filter of the cleaners and the modelling sample."""
        self.model_frame
        return reduce(DataFrame.unionByName, (self.drops[s] for s in (
            "gdp", "population", "snowfall", "model")))

    @cached_property
    def missing(self) -> DataFrame:
        """Nulls of the joined source columns, with the countries affected."""
        master = self.master
        return self.stage("missing_report", lambda: quality.missing_by_entity(
            master, SOURCE_NULL_COLUMNS), ("master",))


_BUILDS: dict[tuple[str, str, str], PanelBuild] = {}


def build(spark: SparkSession, root: str) -> PanelBuild:
    """The shared :class:`PanelBuild` of this session and folder; changed files make a new one."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"), folder_state(spark, root))
    if key not in _BUILDS:
        _BUILDS[key] = PanelBuild(spark, root)
    return _BUILDS[key]


# ---- jobs ----------------------------------------------------------------------------
def participation_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Athlete entries -> one row per (committee, winter edition)."""
    return build(spark, root).rollup


def indicator_series_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Stored API pages -> one row per record."""
    return build(spark, root).records


def indicator_page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stored API pages that yield no records, with the reason."""
    return indicator_pages.quarantine_indicator_pages(build(spark, root).table("indicator_pages"))


def indicator_revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """How repeated fetches revised each yearly figure, and which figures got lost."""
    return ind.revision_audit(build(spark, root).records)


def noc_region_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored region files -> one region label per committee code."""
    return region_files.region_lookup(build(spark, root).table("region_files"))


def medal_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Medal counts of the athlete entries beside those of the edition pages."""
    b = build(spark, root)
    return part.reconcile_medals(b.table("athlete_entries"), b.rollup, b.scraped)


def gdp_indicator_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw GDP table: latest total GDP and GDP per head per (iso3, year)."""
    return build(spark, root).gdp_raw


def population_indicator_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw population table: latest population per (iso3, year)."""
    return build(spark, root).population_raw


def medal_table_extract(spark: SparkSession, root: str) -> DataFrame:
    """Medal-table rows of the latest revision of each edition page."""
    return build(spark, root).medal_rows


def participant_list_extract(spark: SparkSession, root: str) -> DataFrame:
    """Participating committees and athlete counts of the latest edition pages."""
    b = build(spark, root)
    return part.participant_list(b.listed, b.aliases)


def scraped_participation(spark: SparkSession, root: str) -> DataFrame:
    """Page-derived participation table in the roll-up's schema."""
    return build(spark, root).scraped


def harmonised_spine(spark: SparkSession, root: str) -> DataFrame:
    """Both participation sources merged into one row per (iso3, year)."""
    return build(spark, root).spine


def crosswalk_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Country-years merged from several committee codes."""
    return part.crosswalk_collisions(build(spark, root).spine_rows)


def aggregate_entity_screen(spark: SparkSession, root: str) -> DataFrame:
    """Each reported (iso3, name) classified as country or aggregate."""
    return ind.aggregate_entity_screen(build(spark, root).records)


def gdp_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean GDP table for panel countries, 1992-2022."""
    return build(spark, root).gdp_clean


def population_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean population table for panel countries, 1992-2024."""
    return build(spark, root).population_clean


def shape_feature_scan(spark: SparkSession, root: str) -> DataFrame:
    """Geometry profile of each country outline."""
    return shapes.shape_feature_scan(build(spark, root).shapes)


def shape_code_repair(spark: SparkSession, root: str) -> DataFrame:
    """A usable country code for every outline."""
    return build(spark, root).shape_codes


def grid_axis_profile(spark: SparkSession, root: str) -> DataFrame:
    """Axis profile of the snowfall grid."""
    return grid.grid_axis_profile(build(spark, root).grid)


def cell_yearly_snowfall(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-year snowfall totals per grid cell."""
    return raster.cell_yearly_snowfall(build(spark, root).grid)


def cell_zone_mask(spark: SparkSession, root: str) -> DataFrame:
    """Grid cells assigned to the outlines containing their centres."""
    return build(spark, root).mask


def zone_land_area(spark: SparkSession, root: str) -> DataFrame:
    """Masked cell count and area per outline."""
    return build(spark, root).zone_area


def snowfall_zonal_panel(spark: SparkSession, root: str) -> DataFrame:
    """Raw snowfall table: yearly volume and depth per outline."""
    return build(spark, root).snowfall_raw


def snowfall_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean snowfall table for panel countries, 1992-2024."""
    return build(spark, root).snowfall_clean


def master_panel(spark: SparkSession, root: str) -> DataFrame:
    """The country-by-edition master table, written next to its report of missing values."""
    b = build(spark, root)
    b.missing
    return b.master


def model_frame(spark: SparkSession, root: str) -> DataFrame:
    """Complete-case modelling sample."""
    return build(spark, root).model_frame


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per master-table column."""
    return quality.missing_value_report(build(spark, root).master)


def missing_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Nulls of the joined source columns with the countries affected."""
    return build(spark, root).missing


def panel_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the master table."""
    master = build(spark, root).master
    wide = master.withColumns({
        "snowfall": F.col("snowfall_mean_gridcell"),
        "year_fe": F.col("year").cast("string")})
    return quality.panel_profile(wide, quality.complete_condition(wide, MODEL_COLUMNS))


def cleaning_attrition_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows before, dropped and kept at each cleaning filter."""
    return build(spark, root).attrition


def unmatched_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Names on the latest edition pages that match no alias."""
    b = build(spark, root)
    return part.unmatched_team_names(b.medal_rows, b.listed, b.aliases)


def winners_missing_from_list(spark: SparkSession, root: str) -> DataFrame:
    """Medal winners missing from an edition's participant list."""
    b = build(spark, root)
    return part.winners_missing_from_list(b.medal_rows, b.listed, b.aliases)


def zone_name_resolution(spark: SparkSession, root: str, overrides: DataFrame | None = None) -> DataFrame:
    """Outline names resolved to committee codes through the team-name gazetteer.

    Manual ``overrides`` (name, code) win, then exact, case-and-accent-insensitive and
    fuzzy matches; ``collision`` marks codes claimed by several outlines.
    """
    b = build(spark, root)
    shapes_df = b.table("country_shapes").select("feature_id", "name")
    gazetteer = b.aliases.select("alias", F.col("noc_code").alias("code"))
    resolved = names.resolve_names(shapes_df, gazetteer, overrides)
    out = shapes_df.join(resolved, "name", "left")
    out = names.flag_collisions(out)
    return out.select("feature_id", "name", "resolved_code", "match_kind", "distance",
                      "collision")
