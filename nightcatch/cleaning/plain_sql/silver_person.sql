SELECT
    record['session_id'] AS session_id,
    record['hhid'] AS hhid,
    record['dateofobservation'] AS dateofobservation,
    record['individualnum'] AS individualnum,
    record['age'] AS age,
    record['gender'] AS gender,
    record['obs_4_5pm'] AS obs_4_5pm,
    record['obs_5_6pm'] AS obs_5_6pm,
    record['obs_6_7pm'] AS obs_6_7pm,
    record['obs_7_8pm'] AS obs_7_8pm,
    record['obs_8_9pm'] AS obs_8_9pm,
    record['obs_9_10pm'] AS obs_9_10pm,
    record['obs_10_11pm'] AS obs_10_11pm,
    record['obs_11pm_12am'] AS obs_11pm_12am,
    record['obs_12_1am'] AS obs_12_1am,
    record['obs_1_2am'] AS obs_1_2am,
    record['obs_2_3am'] AS obs_2_3am,
    record['obs_3_4am'] AS obs_3_4am,
    record['obs_4_5am'] AS obs_4_5am,
    record['obs_5_6am'] AS obs_5_6am,
    record['obs_6_7am'] AS obs_6_7am,
    record['obs_7_8am'] AS obs_7_8am,
    record['obs_8_9am'] AS obs_8_9am,
    record['obs_9_10am'] AS obs_9_10am,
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
WHERE form = 'hbo_person'
