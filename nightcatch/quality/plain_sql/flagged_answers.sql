-- The records that a check flags for one of their answers.
WITH answers AS (
    SELECT form, mrccode, household AS hhid, visit AS session_id, place AS clocation, method, field, typed,
        as_number(typed) AS n, form || '.' || field AS question
    FROM (
        SELECT * EXCLUDE (extracted_at, hours, mrccode), mrccode AS site, hhid AS household, session_id AS visit,
            clocation AS place, aspirations_method AS method, mrccode
        FROM checked_records
    ) UNPIVOT INCLUDE NULLS (typed FOR field IN (COLUMNS(* EXCLUDE (form, site, household, visit, place, method))))
        AS u (form, mrccode, household, visit, place, method, field, typed)
), required (form, fields) AS (VALUES
    ('ento_collection', ['uniqueid', 'session_id', 'mrccode', 'hhid', 'dateofcollection', 'starttime', 'stoptime']),
    ('ento_mosquito', ['uniqueid', 'session_id', 'mosqnum', 'chour', 'grossspecies', 'mosq_barcode', 'starttime',
        'stoptime']),
    ('pheno_assay', ['uniqueid', 'site_id', 'assaynum', 'mosqspecies', 'numtested', 'numdead', 'numkd']),
    ('hbo_household', ['uniqueid', 'session_id', 'mrccode', 'hhid', 'dateofobservation']),
    ('hbo_person', ['uniqueid', 'session_id', 'individualnum'])
), codes (question, lowest, highest) AS (VALUES
    ('ento_collection.datasource', 1, 2), ('ento_collection.clocation', 1, 2), ('ento_mosquito.chour', 1, 18),
    ('ento_mosquito.grossspecies', 1, 9), ('ento_mosquito.abdstatus', 0, 3), ('pheno_assay.mosqspecies', 1, 9),
    ('hbo_person.gender', 1, 2)
), ranges (field, lowest, highest, severity) AS (VALUES
    ('numsleeprooms', 0, 20, 'WARNING'), ('numsleepareas', 0, 20, 'WARNING'), ('numhangbednets', 0, 20, 'WARNING'),
    ('numpeople', 1, 15, 'WARNING'), ('age', 0, 120, 'ERROR')
), flagged (family, check_name, severity, a) AS (
    SELECT 'required_fields', 'missing_required_field', 'ERROR', a
    FROM answers a JOIN required r ON r.form = a.form WHERE list_contains(fields, field) AND is_blank(typed)
    UNION ALL SELECT 'code_lists', 'invalid_' || field, 'ERROR', a
    FROM answers a JOIN codes c ON c.question = a.question WHERE n NOT BETWEEN lowest AND highest OR n != floor(n)
    UNION ALL SELECT 'code_lists', 'invalid_obs_code', 'ERROR', a
    FROM answers a WHERE starts_with(field, 'obs_') AND n NOT IN (-6, 1, 2, 3, 4, 5)
    UNION ALL SELECT 'code_lists', 'invalid_mrccode', 'ERROR', a
    FROM answers a WHERE question IN ('ento_collection.mrccode', 'hbo_household.mrccode') AND n IS NOT NULL
        AND NOT EXISTS (FROM study_sites s WHERE as_number(s.mrccode) = n)
    UNION ALL SELECT 'value_ranges', 'negative_count', 'ERROR', a
    FROM answers a WHERE field IN ('numfanoph', 'nummanoph', 'numculex') AND n < 0
    UNION ALL SELECT 'value_ranges', 'invalid_' || a.field, severity, a
    FROM answers a JOIN ranges r ON r.field = a.field WHERE n NOT BETWEEN lowest AND highest
    UNION ALL SELECT 'id_formats', 'malformed_session_id', 'ERROR', a
    FROM answers a WHERE question = 'ento_collection.session_id' AND ends_with(typed, '-')
    UNION ALL SELECT 'id_formats', 'invalid_barcode_format', 'ERROR', a
    FROM answers a WHERE field = 'mosq_barcode' AND NOT is_blank(typed)
        AND NOT regexp_full_match(typed, 'H26-[A-Z0-9]+-([0-9]{4}|BUZ[0-9]+)')
    UNION ALL SELECT 'id_formats', 'invalid_hhid_format', 'ERROR', a
    FROM answers a WHERE question = 'hbo_household.hhid' AND NOT regexp_full_match(as_trimmed(typed), '([0-9]{9})?')
    UNION ALL SELECT 'dates_durations', IF(form = 'hbo_household', 'future_obs_date', 'future_collection_date'),
        'ERROR', a
    FROM answers a WHERE question IN ('ento_collection.dateofcollection', 'hbo_household.dateofobservation')
        AND as_day(typed) > DATE '2026-10-15'
    UNION ALL SELECT 'dates_durations', 'date_before_study_start', 'WARNING', a
    FROM answers a WHERE question IN ('ento_collection.dateofcollection', 'hbo_household.dateofobservation')
        AND as_day(typed) < DATE '2026-04-13'
    UNION ALL SELECT 'collection_hours', 'chour_before_6pm', 'WARNING', a FROM answers a WHERE field = 'chour'
        AND n IN (1, 2)
    UNION ALL SELECT 'collection_hours', 'chour_after_6am', 'WARNING', a
    FROM answers a WHERE field = 'chour' AND n IN (15, 16, 17, 18) AND as_trimmed(method) IS DISTINCT FROM '4'
)
SELECT family, check_name, severity, a.field, a.form, a.mrccode, a.hhid, a.session_id, a.clocation FROM flagged
