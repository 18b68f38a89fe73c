WITH copies AS (
    SELECT 'ento_collection' AS form, mrccode, uniqueid, file_name, as_day(dateofcollection) AS day FROM ento_collection
    UNION ALL SELECT 'hbo_household', mrccode, uniqueid, file_name, as_day(dateofobservation) FROM hbo_household
), delays AS (
    SELECT form, mrccode, min(uploaded_at::DATE - day) AS delay
    FROM copies JOIN archive_names USING (file_name)
    WHERE mrccode IS NOT NULL AND NOT is_blank(uniqueid) AND day IS NOT NULL
    GROUP BY form, mrccode, uniqueid
)
SELECT form, mrccode, count(*) AS records, count(*) FILTER (delay > 14) AS late_records,
    median(delay::DOUBLE) AS median_delay, max(delay)::INTEGER AS max_delay
FROM delays
GROUP BY form, mrccode
