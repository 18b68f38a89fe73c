SELECT
    record['site_id'] AS site_id,
    record['assaydate'] AS assaydate,
    record['assaynum'] AS assaynum,
    record['mosqspecies'] AS mosqspecies,
    record['insecticidename'] AS insecticidename,
    record['numtested'] AS numtested,
    record['numdead'] AS numdead,
    record['numkd'] AS numkd,
    record['pctmortality'] AS pctmortality,
    record['pctkd'] AS pctkd,
    record['uniqueid'] AS uniqueid,
    record['swver'] AS swver,
    record['survey_id'] AS survey_id,
    record['starttime'] AS starttime,
    record['stoptime'] AS stoptime,
    record['lastmod'] AS lastmod,
    record['run_uuid'] AS run_uuid,
    record['file_name'] AS file_name,
    record['file_path'] AS file_path,
    record['country'] AS country,
    record['community'] AS community,
    extracted_at
FROM silver_records
WHERE form = 'pheno_assay'
