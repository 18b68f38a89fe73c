SELECT
    record['site_id'] AS site_id,
    record['district'] AS district,
    record['subcounty'] AS subcounty,
    record['village'] AS village,
    record['assaydate'] AS assaydate,
    record['nassays'] AS nassays,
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
WHERE form = 'pheno_site'
