"""Descriptive jobs and map tables built on the master table."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alpenglow.operators import mapping, summaries
from alpenglow.plans.panel import PanelBuild, build
from alpenglow.sources.shapes import geojson_features

CORRELATION_COLUMNS = ["total_medals", "log_total_medals", "snowfall", "log_gdp",
                       "log_population"]


def noc_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Vertex table of the similarity graph: one row per committee."""
    return summaries.entity_feature_summary(build(spark, root).master)


def country_map_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-country map roll-up, filled and rounded for display."""
    return summaries.country_map_summary(build(spark, root).master)


@cache
def map_attributes(panel: PanelBuild) -> DataFrame:
    """Every outline with its country's map fields, stored: the class breaks and the map both read it."""
    return panel.stage("map_attributes", lambda: mapping.outline_attributes(
        panel.shape_codes, summaries.country_map_summary(panel.master)))


def medal_class_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Class breaks of the snowfall map."""
    return mapping.class_breaks(map_attributes(build(spark, root)))


def map_table(panel: PanelBuild) -> DataFrame:
    attributes = map_attributes(panel)
    return mapping.assign_classes(attributes, mapping.class_breaks(attributes))


def choropleth_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per outline with its map class and tooltip fields."""
    return map_table(build(spark, root))


def choropleth_features(panel: PanelBuild) -> DataFrame:
    """Enriched outlines as one GeoJSON Feature string per outline."""
    geometry = panel.shapes.select("feature_id", "geometry")
    return geojson_features(map_table(panel).join(geometry, "feature_id"))


def medal_overdispersion(spark: SparkSession, root: str) -> DataFrame:
    """Variance-to-mean check of the modelled medal counts."""
    return summaries.overdispersion_check(build(spark, root).model_frame)


def distribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distributions of medal counts and snowfall depth."""
    return summaries.distribution_summary(build(spark, root).master,
                                          ["total_medals", "snowfall_mean_gridcell"])


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of the model variables in long form."""
    return summaries.correlation_matrix(build(spark, root).model_frame, CORRELATION_COLUMNS)


def snowfall_quartile_medals(spark: SparkSession, root: str) -> DataFrame:
    """Medal outcomes by snowfall quartile."""
    return summaries.quartile_comparison(build(spark, root).model_frame)
