-- Every silver record once for each site that it is checked under, with the columns of all forms side by side.
SELECT 'ento_collection' AS form, * FROM silver_collection WHERE mrccode IS NOT NULL
UNION ALL BY NAME
SELECT 'hbo_household' AS form, * FROM silver_household WHERE mrccode IS NOT NULL
UNION ALL BY NAME
SELECT 'ento_mosquito' AS form, * FROM silver_mosquito
WHERE mrccode IN (SELECT mrccode FROM silver_collection UNION SELECT mrccode FROM silver_household)
UNION ALL BY NAME
SELECT 'hbo_person' AS form, *, list_value(*COLUMNS('^obs_')) AS hours
FROM silver_person JOIN (SELECT DISTINCT session_id, mrccode FROM silver_household WHERE mrccode IS NOT NULL)
    USING (session_id)
UNION ALL BY NAME
SELECT 'pheno_site' AS form, '' AS mrccode, * FROM silver_pheno_site
UNION ALL BY NAME
SELECT 'pheno_assay' AS form, '' AS mrccode, * FROM silver_pheno_assay
