-- Every distinct (iso3, name) of the flattened records, classified country or aggregate.
WITH pairs AS (SELECT DISTINCT iso3, country_name FROM indicator_series_flatten),
r AS (
    SELECT iso3, country_name,
        CASE
            WHEN iso3 IS NULL OR length(iso3) <> 3 THEN 'malformed_code'
            WHEN substr(iso3, 1, 2) IN ('XJ', 'XL', 'XM', 'XN', 'XO', 'XP', 'XQ', 'XR', 'XS',
                'XU', 'XY', 'ZB', 'ZF', 'ZG', 'ZH', 'ZI', 'ZJ', 'ZQ', 'ZT', 'ZW', 'OE', 'EU',
                'V1', 'V2', 'V3', 'V4') THEN 'code_prefix'
            WHEN list_bool_or(list_transform(['world', 'income', 'oecd', 'euro', 'region',
                'blend', 'ida', 'ibrd', 'ifc', 'miga', 'small states', 'fragile',
                'heavily indebted', 'least developed', 'sub-saharan', 'latin america',
                'east asia', 'south asia', 'middle east', 'north africa', 'pacific',
                'caribbean', 'central europe', 'balkans', 'developing', 'emerging',
                'advanced economies'], lambda k: coalesce(contains(lower(country_name), k), false)))
                THEN 'name_keyword'
        END AS reason
    FROM pairs
)
SELECT iso3, country_name, reason IS NOT NULL AS is_aggregate, reason FROM r
