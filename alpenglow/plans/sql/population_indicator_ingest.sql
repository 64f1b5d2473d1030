-- Latest fetched population record per (iso3, year), truncated to a whole number.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY iso3, year
                                     ORDER BY fetched_at DESC, page_id DESC, position DESC) AS rn
        FROM indicator_series_flatten
        WHERE indicator = 'POP.TOTAL' AND iso3 IS NOT NULL) WHERE rn = 1
)
SELECT iso3, country_name, year,
       CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN CAST(trunc(value) AS BIGINT) END
           AS population_total
FROM latest
