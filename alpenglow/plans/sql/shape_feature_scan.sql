-- Parts, rings, holes, points and bounding box of each outline.
WITH pts AS (
    SELECT feature_id, unnest(flatten(flatten(geometry))) AS p FROM country_shapes
), box AS (
    SELECT feature_id, min(p[1]) AS lon_min, max(p[1]) AS lon_max,
           min(p[2]) AS lat_min, max(p[2]) AS lat_max
    FROM pts GROUP BY feature_id
)
SELECT s.feature_id,
       CAST(len(geometry) AS INTEGER) AS n_parts,
       CAST(len(flatten(geometry)) AS INTEGER) AS n_rings,
       CAST(len(flatten(geometry)) - len(geometry) AS INTEGER) AS n_holes,
       CAST(len(flatten(flatten(geometry))) AS INTEGER) AS n_points,
       lon_min, lon_max, lat_min, lat_max
FROM country_shapes s LEFT JOIN box USING (feature_id)
