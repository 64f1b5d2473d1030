"""Raster-to-zone statistics: yearly cell totals, the cell-to-outline mask, zone areas and
the yearly snowfall volume and depth per outline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alpenglow.functions.columns import cell_area_km2, is_missing

TILE_DEG = 1.0


def cell_yearly_snowfall(grid: DataFrame) -> DataFrame:
    """Calendar-year totals per cell; exact repeats of a month count once, missing adds 0.

    One shuffle: the (month, value) pairs of a cell-year form a set of at most twelve
    entries, which Spark builds map-side before shuffling, so repeats vanish without a
    separate dedup stage.
    """
    g = grid.select("latitude", "longitude", F.year("valid_time").alias("year"),
                    F.struct("valid_time", "sf").alias("_m"))
    agg = g.groupBy("latitude", "longitude", "year").agg(F.collect_set("_m").alias("_ms"))
    months = F.filter("_ms", lambda m: ~is_missing(m["sf"]))
    total = F.aggregate(months, F.lit(0.0), lambda acc, m: acc + m["sf"])
    n_months = F.size(F.array_distinct(F.transform(months, lambda m: m["valid_time"])))
    return agg.select("latitude", "longitude", "year", total.alias("sf_m"),
                      n_months.cast("bigint").alias("n_months"))


def _ring_edges(shapes: DataFrame) -> DataFrame:
    """Edges (x1, y1, x2, y2) of every ring, tagged with feature and part."""
    parts = shapes.select("feature_id", F.posexplode("geometry").alias("part", "_rings"))
    rings = parts.select("feature_id", "part", F.explode("_rings").alias("_pts"))
    n = F.size("_pts")
    edges = rings.select("feature_id", "part", F.explode(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.struct(F.try_element_at("_pts", i)[0].alias("x1"),
                           F.try_element_at("_pts", i)[1].alias("y1"),
                           F.try_element_at("_pts", i + 1)[0].alias("x2"),
                           F.try_element_at("_pts", i + 1)[1].alias("y2")))).alias("_e"))
    return edges.select("feature_id", "part", "_e.*").filter(F.col("y1") != F.col("y2"))


def cell_zone_mask(grid: DataFrame, shapes: DataFrame, codes: DataFrame,
                   tile_deg: float = TILE_DEG) -> DataFrame:
    """Cells whose centre lies inside an outline (even-odd rule over a part's rings).

    Scanline fill: for every distinct cell latitude, each part's ring edges crossing that
    latitude give x positions; sorted and paired they are the inside intervals.  Cells are
    then equi-joined to the intervals on (latitude, longitude tile), so no cell is tested
    against a polygon whose row it does not touch.  Longitudes above 180 are shifted by
    -360 for the test; the output keeps the grid's longitude.
    """
    cells = grid.select("latitude", "longitude").distinct()
    lats = cells.select("latitude").distinct().withColumn(
        "_band", F.floor(F.col("latitude") / tile_deg))
    edges = _ring_edges(shapes)
    lo = F.least("y1", "y2")
    hi = F.greatest("y1", "y2")
    edges = edges.withColumn("_band", F.explode(F.sequence(F.floor(lo / tile_deg),
                                                          F.floor(hi / tile_deg))))
    hits = edges.join(lats, "_band").filter(
        (F.col("y1") > F.col("latitude")) != (F.col("y2") > F.col("latitude")))
    x = F.col("x1") + (F.col("latitude") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (
        F.col("y2") - F.col("y1"))
    crossings = hits.groupBy("feature_id", "part", "latitude").agg(
        F.array_sort(F.collect_list(x)).alias("_xs"))
    intervals = crossings.filter(F.size("_xs") >= 2).select("feature_id", "latitude", F.explode(F.transform(
        F.sequence(F.lit(0), F.floor(F.size("_xs") / 2).cast("int") - 1),
        lambda i: F.struct(F.try_element_at("_xs", 2 * i + 1).alias("x_lo"),
                           F.try_element_at("_xs", 2 * i + 2).alias("x_hi")))).alias("_iv"))
    intervals = intervals.select("feature_id", "latitude", "_iv.x_lo", "_iv.x_hi")
    intervals = intervals.withColumn("_tile", F.explode(F.sequence(
        F.floor(F.col("x_lo") / tile_deg), F.floor(F.col("x_hi") / tile_deg))))
    lon = F.when(F.col("longitude") > 180, F.col("longitude") - 360).otherwise(F.col("longitude"))
    c = cells.withColumn("_lon", lon).withColumn("_tile", F.floor(F.col("_lon") / tile_deg))
    inside = c.join(intervals, ["latitude", "_tile"]).filter(
        (F.col("_lon") > F.col("x_lo")) & (F.col("_lon") < F.col("x_hi")))
    mask = inside.select("latitude", "longitude", "feature_id").distinct()
    code = codes.select("feature_id", "code")
    return mask.join(code, "feature_id").select("latitude", "longitude",
                                                             "feature_id", "code")


def zone_land_area(mask: DataFrame) -> DataFrame:
    """Cells and summed cell area per outline, each masked cell counted once."""
    return (mask.select("feature_id", "code", "latitude", "longitude",
                        cell_area_km2("latitude").alias("_a"))
            .groupBy("feature_id", "code")
            .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("_a").alias("area_km2")))


def snowfall_zonal_panel(grid: DataFrame, mask: DataFrame, area: DataFrame,
                         names: DataFrame) -> DataFrame:
    """Yearly volume (km3) and area-weighted depth (mm) per outline over the grid's span.

    Every outline with cells gets every year of the grid's time span; a cell without rows
    in a year adds 0.  Depth is volume / area * 1e6, NULL (with the volume) when the area
    is not positive.
    """
    yearly = cell_yearly_snowfall(grid)
    vol = (yearly.join(mask.select("latitude", "longitude", "feature_id"),
                       ["latitude", "longitude"])
           .select("feature_id", "year",
                   (F.col("sf_m") * cell_area_km2("latitude") / F.lit(1000.0)).alias("_v"))
           .groupBy("feature_id", "year").agg(F.sum("_v").alias("_km3")))
    # the grid's calendar years: one aggregate row, expanded to a few dozen rows
    years = grid.agg(F.year(F.min("valid_time")).alias("_y0"),
                     F.year(F.max("valid_time")).alias("_y1")).filter(F.col("_y0").isNotNull())
    years = years.select(F.explode(F.sequence("_y0", "_y1")).alias("year"))
    frame = area.select("feature_id", "code", "area_km2").crossJoin(years)
    j = frame.join(vol, ["feature_id", "year"], "left").join(
        names.select("feature_id", F.col("name").alias("country_name")),
        "feature_id", "left")
    positive = F.col("area_km2") > 0
    km3 = F.when(positive, F.coalesce(F.col("_km3"), F.lit(0.0)))
    return j.select("feature_id", F.col("code").alias("iso3"), "country_name",
                    F.col("year").cast("int").alias("year"), km3.alias("snowfall_km3"),
                    F.when(positive, km3 / F.col("area_km2") * F.lit(1e6)).alias("snowfall_mm"))
