"""Master table and map features as files for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alpenglow.plans.panel import PanelBuild, build
from alpenglow.plans.summaries import choropleth_features
from alpenglow.sources.csv_tables import column_differences, read_csv, write_csv
from alpenglow.sources.shapes import write_geojson_lines


def export_master(panel: PanelBuild) -> DataFrame:
    """Write the master table as sorted CSV, check every value read back, and return the rows read.

    The table ``master_csv_differences`` says per column how many values changed on the way.
    """
    master = panel.master
    path = panel.store.write("master_csv", master, lambda df, path: write_csv(df, path, ["year", "country"]))
    back = read_csv(panel.spark, path, master.schema)
    panel.store.put("master_csv_differences", column_differences(master, back, ["country", "year"]))
    return back


def csv_panel_export(spark: SparkSession, root: str) -> DataFrame:
    """The master table after a round trip through headed CSV files."""
    return export_master(build(spark, root))


def choropleth_geojson_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the enriched outlines as GeoJSON, one feature per line, and return the features."""
    panel = build(spark, root)
    features = panel.store.put("map_features", choropleth_features(panel))
    panel.store.write("map_geojson", features, write_geojson_lines)
    return features
