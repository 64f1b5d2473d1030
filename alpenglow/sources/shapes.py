"""Country outlines: geometry profile, code repair, and the GeoJSON feature sink.

Geometry is ``array<array<array<array<double>>>>``: parts -> rings -> points -> [lon, lat].
The first ring of a part is its outline and later rings are holes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTINEL_CODES = ("-99", "-1", "")
CODE_COLUMNS = ("iso_a3_eh", "iso_a3", "adm0_a3")


def shape_feature_scan(shapes: DataFrame) -> DataFrame:
    """Parts, rings, holes, points and bounding box of each feature."""
    g = F.col("geometry")
    rings = F.flatten(g)
    points = F.flatten(rings)
    lons = F.transform(points, lambda p: p[0])
    lats = F.transform(points, lambda p: p[1])
    return shapes.select(
        "feature_id",
        F.size(g).cast("int").alias("n_parts"),
        F.size(rings).cast("int").alias("n_rings"),
        (F.size(rings) - F.size(g)).cast("int").alias("n_holes"),
        F.size(points).cast("int").alias("n_points"),
        F.array_min(lons).alias("lon_min"), F.array_max(lons).alias("lon_max"),
        F.array_min(lats).alias("lat_min"), F.array_max(lats).alias("lat_max"))


def shape_code_repair(shapes: DataFrame) -> DataFrame:
    """Usable code per outline: the first present code column, upper-cased and trimmed,
    with sentinel or empty values replaced by the administrative code (``patched``)."""
    first = next(c for c in CODE_COLUMNS if c in shapes.columns)
    raw = F.upper(F.trim(F.col(first)))
    fallback = F.upper(F.trim(F.col("adm0_a3")))
    patched = raw.isNull() | raw.isin(*SENTINEL_CODES)
    return shapes.select("feature_id", raw.alias("raw_code"),
                         F.when(patched, fallback).otherwise(raw).alias("code"), "name",
                         patched.alias("patched"))


def geojson_features(df: DataFrame, geometry: str = "geometry", key: str = "feature_id") -> DataFrame:
    """One GeoJSON Feature per row: every other column as a property (NULLs kept) and the
    geometry as a MultiPolygon with the coordinates unchanged."""
    props = [c for c in df.columns if c != geometry]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(c) for c in props]).alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), F.col(geometry).alias("coordinates"))
        .alias("geometry"))
    return df.select(key, F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def write_geojson_lines(features: DataFrame, path: str) -> None:
    """Write one feature per line as text files into the new folder ``path``."""
    features.select("feature").write.text(path)
