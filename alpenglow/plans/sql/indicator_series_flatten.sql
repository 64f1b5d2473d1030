-- One row per record of every page whose body is a JSON array with an array second.
WITH pages AS (
    SELECT page_id, indicator, fetched_at, json_extract(body, '$[1]') AS recs
    FROM indicator_pages
    WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), arrays AS (
    SELECT * FROM pages WHERE json_type(recs) = 'ARRAY'
), records AS (
    SELECT page_id, indicator, fetched_at, i AS position,
           json_extract(recs, '$[' || i || ']') AS r
    FROM arrays, range(CAST(json_array_length(recs) AS BIGINT)) t(i)
), fields AS (
    SELECT page_id, CAST(position AS INTEGER) AS position, indicator, fetched_at,
           CASE WHEN coalesce(json_extract_string(r, '$.countryiso3code'), '') = ''
                THEN json_extract_string(r, '$.country.id')
                ELSE json_extract_string(r, '$.countryiso3code') END AS iso3,
           json_extract_string(r, '$.country.value') AS country_name,
           json_extract_string(r, '$.date') AS date_text,
           json_extract_string(r, '$.value') AS value_text
    FROM records
)
SELECT page_id, position, indicator, fetched_at, iso3, country_name,
       CAST(trim(date_text) AS INTEGER) AS year,
       CASE WHEN regexp_full_match(value_text, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN CAST(trim(value_text) AS DOUBLE) END AS value
FROM fields
WHERE regexp_full_match(date_text, '\s*[+-]?[0-9]+\s*')
