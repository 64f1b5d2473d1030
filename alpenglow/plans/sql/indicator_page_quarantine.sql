-- Pages that give no records, with the reason.
WITH p AS (
    SELECT page_id, indicator, fetched_at, body, json_valid(body) AS ok FROM indicator_pages
), c AS (
    SELECT page_id, indicator, fetched_at,
           CASE
               WHEN NOT ok THEN 'malformed'
               WHEN json_type(body) <> 'ARRAY' OR json_array_length(body) <> 2
                    OR json_type(body, '$[0]') <> 'OBJECT' THEN 'error'
               WHEN json_extract(body, '$[0].message') IS NOT NULL THEN 'error'
               WHEN json_type(body, '$[1]') = 'NULL' THEN 'no_records'
               WHEN json_type(body, '$[1]') = 'ARRAY' AND json_array_length(body, '$[1]') = 0
                    THEN 'no_records'
               WHEN json_type(body, '$[1]') <> 'ARRAY' THEN 'no_records'
           END AS reason
    FROM p
)
SELECT page_id, indicator, fetched_at, reason FROM c WHERE reason IS NOT NULL
