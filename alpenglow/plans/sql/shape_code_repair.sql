-- A usable code per outline: iso_a3_eh, or adm0_a3 for sentinel and empty values.
SELECT feature_id, upper(trim(iso_a3_eh)) AS raw_code,
       CASE WHEN upper(trim(iso_a3_eh)) IN ('-99', '-1', '') OR iso_a3_eh IS NULL
            THEN upper(trim(adm0_a3)) ELSE upper(trim(iso_a3_eh)) END AS code,
       name,
       (upper(trim(iso_a3_eh)) IN ('-99', '-1', '') OR iso_a3_eh IS NULL) AS patched
FROM country_shapes
