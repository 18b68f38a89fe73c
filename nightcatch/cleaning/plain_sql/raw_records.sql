-- The rows of all six forms in one shape: the declared columns as two lists, of names and of answers.
WITH forms AS (
    SELECT 'ento_collection' AS form, to_json(t) AS record, extracted_at FROM ento_collection t
    UNION ALL SELECT 'ento_mosquito', to_json(t), extracted_at FROM ento_mosquito t
    UNION ALL SELECT 'pheno_site', to_json(t), extracted_at FROM pheno_site t
    UNION ALL SELECT 'pheno_assay', to_json(t), extracted_at FROM pheno_assay t
    UNION ALL SELECT 'hbo_household', to_json(t), extracted_at FROM hbo_household t
    UNION ALL SELECT 'hbo_person', to_json(t), extracted_at FROM hbo_person t
)
SELECT
    row_number() OVER () AS row_id,
    form,
    json_keys(record)[:-7] AS names,
    json_extract_string(record, '$.*')[:-7] AS answers,
    json_extract_string(record, '$.*')[-6:-2] AS lineage,
    record ->> 'uniqueid' AS uniqueid,
    record ->> 'file_name' AS file_name,
    extracted_at
FROM forms
