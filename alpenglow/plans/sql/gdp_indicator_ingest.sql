-- Latest fetched record per (indicator, iso3, year), the two GDP series side by side.
WITH r AS (
    SELECT * FROM indicator_series_flatten
    WHERE indicator IN ('GDP.CUR.USD', 'GDP.PCAP.USD') AND iso3 IS NOT NULL
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY indicator, iso3, year
                                     ORDER BY fetched_at DESC, page_id DESC, position DESC) AS rn
        FROM r) WHERE rn = 1
), total AS (SELECT iso3, year, country_name, value AS gdp_usd FROM latest
             WHERE indicator = 'GDP.CUR.USD'),
per_head AS (SELECT iso3, year, value AS gdp_per_capita_usd FROM latest
             WHERE indicator = 'GDP.PCAP.USD')
SELECT coalesce(t.iso3, p.iso3) AS iso3, t.country_name, coalesce(t.year, p.year) AS year,
       t.gdp_usd, p.gdp_per_capita_usd
FROM total t FULL OUTER JOIN per_head p ON t.iso3 = p.iso3 AND t.year = p.year
