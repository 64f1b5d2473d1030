-- Axis sizes, span, repeated rows and missing values of the snowfall grid.
SELECT count(*) AS n_rows,
       count(DISTINCT valid_time) AS n_times,
       count(DISTINCT latitude) AS n_latitudes,
       count(DISTINCT longitude) AS n_longitudes,
       (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM snow_grid)) AS n_cells,
       min(valid_time) AS first_time, max(valid_time) AS last_time,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT valid_time, latitude, longitude
                                          FROM snow_grid)) AS n_repeated,
       count(*) FILTER (WHERE sf IS NULL OR isnan(sf)) AS n_missing
FROM snow_grid
