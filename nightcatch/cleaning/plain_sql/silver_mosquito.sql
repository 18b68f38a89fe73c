SELECT
    record['session_id'] AS session_id,
    record['hhid'] AS hhid,
    record['dateofcollection'] AS dateofcollection,
    record['clocation'] AS clocation,
    record['mrccode'] AS mrccode,
    record['sitecode'] AS sitecode,
    record['mosqnum'] AS mosqnum,
    record['chour'] AS chour,
    record['grossspecies'] AS grossspecies,
    record['abdstatus'] AS abdstatus,
    record['mosq_barcode_num'] AS mosq_barcode_num,
    record['mosq_barcode_num2'] AS mosq_barcode_num2,
    record['mosq_barcode'] AS mosq_barcode,
    record['aspirations_method'] AS aspirations_method,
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
WHERE form = 'ento_mosquito'
