-- Masked cells and their summed area per outline.
SELECT feature_id, code, count(*) AS n_cells,
       sum(6371.0 * 6371.0 * radians(0.1) * radians(0.1) * cos(radians(latitude))) AS area_km2
FROM cell_zone_mask GROUP BY feature_id, code
