SELECT
    record['session_id'] AS session_id,
    record['dateofcollection'] AS dateofcollection,
    record['clocation'] AS clocation,
    record['mrccode'] AS mrccode,
    record['hhid'] AS hhid,
    record['datasource'] AS datasource,
    record['numfanoph'] AS numfanoph,
    record['nummanoph'] AS nummanoph,
    record['numculex'] AS numculex,
    record['aspirations_method'] AS aspirations_method,
    record['rain'] AS rain,
    record['windforce'] AS windforce,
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
WHERE form = 'ento_collection'
