WITH placed AS (
    SELECT *, left(form, 3) AS family, record['session_id'] AS session_id FROM silver_records
), parents AS (
    FROM placed
    WHERE form IN ('ento_collection', 'hbo_household')
        AND record['mrccode'] IN (SELECT mrccode FROM study_sites WHERE aspiration)
), children AS (
    FROM placed SEMI JOIN parents USING (family, session_id) WHERE form IN ('ento_mosquito', 'hbo_person')
)
SELECT form, record['file_name'] AS file_name, map_values(record)[:-6] AS field_values
FROM (FROM parents UNION ALL FROM children)
