WITH unchecked AS (
    SELECT 'ento_collection' AS form FROM silver_collection WHERE mrccode IS NULL
    UNION ALL SELECT 'hbo_household' FROM silver_household WHERE mrccode IS NULL
    UNION ALL SELECT 'ento_mosquito' FROM silver_mosquito
        ANTI JOIN (SELECT mrccode FROM silver_collection UNION SELECT mrccode FROM silver_household) USING (mrccode)
    UNION ALL SELECT 'hbo_person' FROM silver_person
        ANTI JOIN (FROM silver_household WHERE mrccode IS NOT NULL) USING (session_id)
)
SELECT form, mrccode, true AS checked, count(*) AS record_count FROM checked_records GROUP BY form, mrccode
UNION ALL
SELECT form, '', false, count(*) FROM unchecked GROUP BY form
