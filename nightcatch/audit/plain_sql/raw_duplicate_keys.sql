WITH keyed (form, mrccode, field, value, place) AS (
    SELECT 'ento_collection', mrccode, 'uniqueid', uniqueid, clocation FROM ento_collection
    UNION ALL SELECT 'ento_mosquito', mrccode, 'uniqueid', uniqueid, 'any' FROM ento_mosquito
    UNION ALL SELECT 'ento_mosquito', mrccode, 'mosq_barcode', mosq_barcode, 'any' FROM ento_mosquito
    UNION ALL SELECT 'hbo_household', mrccode, 'uniqueid', uniqueid, 'any' FROM hbo_household
), repeated AS (
    FROM keyed WHERE mrccode IS NOT NULL AND NOT is_blank(value) AND NOT is_blank(place)
    QUALIFY count(*) OVER (PARTITION BY form, mrccode, field, value, place) > 1
)
SELECT form, mrccode, field, count(*) AS record_count, count(DISTINCT (value, place)) AS repeated_keys,
    list(DISTINCT value ORDER BY value)[:5] AS examples
FROM repeated
GROUP BY ALL
