SELECT
    record['session_id'] AS session_id,
    record['mrccode'] AS mrccode,
    record['hhid'] AS hhid,
    record['dateofobservation'] AS dateofobservation,
    record['numsleeprooms'] AS numsleeprooms,
    record['numsleepareas'] AS numsleepareas,
    record['numhangbednets'] AS numhangbednets,
    record['numpeople'] AS numpeople,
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
WHERE form = 'hbo_household'
