-- The flags that count something other than the records of a site, each with its weight.
WITH collections AS (
    SELECT *, as_day(dateofcollection) AS day FROM checked_records WHERE form = 'ento_collection'
), cells AS (
    SELECT form, mrccode, unnest(map_entries(record), recursive := true)
    FROM (SELECT *, record['mrccode'] AS mrccode FROM silver_records)
    SEMI JOIN (FROM checked_records WHERE form IN ('ento_collection', 'hbo_household')) USING (mrccode)
), visits AS (
    SELECT DISTINCT mrccode, day, hhid FROM collections WHERE day IS NOT NULL AND hhid IS NOT NULL
), catches AS (
    SELECT mrccode, hhid, session_id, clocation, field, as_number(typed) AS n
    FROM collections UNPIVOT (typed FOR field IN (numfanoph, nummanoph, numculex))
    WHERE hhid IS NOT NULL AND clocation IN ('1', '2') AND n IS NOT NULL
), fenced AS (
    SELECT *, count(*) OVER own AS size, quantile_cont(n, 0.25) OVER own AS q1, quantile_cont(n, 0.75) OVER own AS q3
    FROM catches WINDOW own AS (PARTITION BY mrccode, hhid, clocation, field)
), miscounted AS (
    FROM checked_records h
    WHERE form = 'hbo_household' AND session_id != ''
        AND trunc(as_number(numpeople)) != (SELECT count(*) FROM silver_person p WHERE p.session_id = h.session_id)
)
SELECT 'sparse_columns' AS family, 'sparse_column' AS check_name, 'WARNING' AS severity, form, mrccode, key AS field,
    '' AS qualifier, count(*) - count(value) AS weight, NULL AS hhid, NULL AS session_id, NULL AS clocation
FROM cells GROUP BY form, mrccode, key HAVING weight > count(*) / 2
UNION ALL
SELECT 'low_volume_files', 'low_device_record_count', 'WARNING', form, mrccode, 'file_name', '', 1, NULL, NULL, NULL
FROM collections GROUP BY form, mrccode, file_name HAVING count(*) <= 2
UNION ALL
SELECT 'missing_nights', 'missing_collection_night', 'WARNING', 'ento_collection', mrccode, 'dateofcollection',
    day::VARCHAR, 1, hhid, NULL, NULL
FROM (
    SELECT a.mrccode, a.day, b.hhid FROM visits a JOIN visits b ON a.mrccode = b.mrccode
        AND yearweek(a.day) = yearweek(b.day)
    EXCEPT FROM visits
)
UNION ALL
SELECT 'count_outliers', 'count_outlier', 'WARNING', 'ento_collection', mrccode, field,
    IF(clocation = '1', 'outdoor', 'indoor'), 1, hhid, session_id, clocation
FROM fenced WHERE size >= 10 AND q3 > q1 AND n > q3 + 1.5 * (q3 - q1)
UNION ALL
SELECT 'household_vs_persons', 'person_count_vs_numpeople', 'ERROR', 'hbo_person', mrccode, 'numpeople', '', 1, hhid,
    session_id, NULL
FROM miscounted
UNION ALL
SELECT 'household_vs_persons', 'person_count_vs_numpeople', 'ERROR', 'hbo_person', h.mrccode, 'numpeople', '', 0,
    p.hhid, p.session_id, NULL
FROM miscounted h JOIN silver_person p ON p.session_id = h.session_id
UNION ALL
SELECT 'orphans', 'orphan_hbo_person', 'ERROR', 'hbo_person', '', 'session_id', '', 1, hhid, session_id, NULL
FROM silver_person p
WHERE EXISTS (FROM silver_household) AND NOT EXISTS (FROM silver_household h
    WHERE h.session_id = coalesce(p.session_id, ''))
