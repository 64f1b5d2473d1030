-- Yearly snowfall volume (km3) and area-weighted depth (mm) per outline over the grid's years.
WITH years AS (
    SELECT CAST(unnest(range(min(year(valid_time)), max(year(valid_time)) + 1)) AS INTEGER) AS year
    FROM snow_grid
), vol AS (
    SELECT m.feature_id, y.year,
           sum(y.sf_m * 6371.0 * 6371.0 * radians(0.1) * radians(0.1)
               * cos(radians(m.latitude)) / 1000.0) AS km3
    FROM cell_zone_mask m JOIN cell_yearly_snowfall y USING (latitude, longitude)
    GROUP BY m.feature_id, y.year
), frame AS (
    SELECT z.feature_id, z.code, z.area_km2, years.year FROM zone_land_area z CROSS JOIN years
)
SELECT f.feature_id, f.code AS iso3, s.name AS country_name, f.year,
       CASE WHEN f.area_km2 > 0 THEN coalesce(v.km3, 0.0) END AS snowfall_km3,
       CASE WHEN f.area_km2 > 0 THEN coalesce(v.km3, 0.0) / f.area_km2 * 1e6 END AS snowfall_mm
FROM frame f
LEFT JOIN vol v ON v.feature_id = f.feature_id AND v.year = f.year
LEFT JOIN country_shapes s ON s.feature_id = f.feature_id
