-- Brute-force even-odd test of every distinct cell centre against every ring edge.
WITH cells AS (
    SELECT DISTINCT latitude, longitude,
           CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END AS x
    FROM snow_grid
), parts AS (
    SELECT feature_id, unnest(geometry) AS rings, generate_subscripts(geometry, 1) AS part
    FROM country_shapes
), rings AS (
    SELECT feature_id, part, unnest(rings) AS ring FROM parts
), edges AS (
    SELECT feature_id, part, ring[i][1] AS x1, ring[i][2] AS y1,
           ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM rings, range(1, len(ring)) t(i)
), hits AS (
    SELECT c.latitude, c.longitude, e.feature_id, e.part, count(*) AS n
    FROM cells c JOIN edges e
      ON (e.y1 > c.latitude) <> (e.y2 > c.latitude)
     AND c.x < e.x1 + (c.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY ALL
), inside AS (
    SELECT DISTINCT latitude, longitude, feature_id FROM hits WHERE n % 2 = 1
)
SELECT i.latitude, i.longitude, i.feature_id, r.code
FROM inside i JOIN shape_code_repair r USING (feature_id)
