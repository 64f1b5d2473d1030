-- Calendar-year totals per cell; repeats count once, missing months add 0.
WITH d AS (SELECT DISTINCT valid_time, latitude, longitude, sf FROM snow_grid)
SELECT latitude, longitude, CAST(year(valid_time) AS INTEGER) AS year,
       coalesce(sum(sf) FILTER (WHERE sf IS NOT NULL AND NOT isnan(sf)), 0.0) AS sf_m,
       count(DISTINCT valid_time) FILTER (WHERE sf IS NOT NULL AND NOT isnan(sf)) AS n_months
FROM d GROUP BY latitude, longitude, year(valid_time)
