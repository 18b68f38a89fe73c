SELECT form, mrccode, count(*) AS record_count, min(day) AS oldest_day
FROM (
    SELECT 'ento_collection' AS form, mrccode, as_day(dateofcollection) AS day FROM silver_collection
    UNION ALL SELECT 'hbo_household', mrccode, as_day(dateofobservation) FROM silver_household
)
WHERE mrccode IS NOT NULL AND day < DATE '2026-09-15'
GROUP BY form, mrccode
