-- The gold rows of all six forms, each as JSON beside its id and its date.
SELECT 'ento_collection' AS form, uniqueid, dateofcollection AS typed, collection_date AS day, to_json(g) AS record
FROM gold_collection g
UNION ALL SELECT 'ento_mosquito', uniqueid, dateofcollection, collection_date, to_json(g) FROM gold_mosquito g
UNION ALL SELECT 'pheno_site', uniqueid, assaydate, assay_date, to_json(g) FROM gold_pheno_site g
UNION ALL SELECT 'pheno_assay', uniqueid, assaydate, assay_date, to_json(g) FROM gold_pheno_assay g
UNION ALL SELECT 'hbo_household', uniqueid, dateofobservation, observation_date, to_json(g) FROM gold_household g
UNION ALL SELECT 'hbo_person', uniqueid, dateofobservation, observation_date, to_json(g) FROM gold_person g
