-- The records that a check flags for several of their answers, or in comparison with other records.
WITH records AS (
    SELECT
        *,
        [as_number(code) FOR code IN hours] AS night,
        as_time(starttime) AS started,
        as_time(stoptime) AS stopped,
        as_number(numtested) AS tested,
        trunc(as_number(individualnum)) AS serial
    FROM checked_records
), collections AS (
    FROM records WHERE form = 'ento_collection'
), mosquitoes AS (
    FROM records WHERE form = 'ento_mosquito'
), households AS (
    FROM records WHERE form = 'hbo_household'
), persons AS (
    FROM records WHERE form = 'hbo_person'
), counted AS (
    SELECT r, coalesce(as_number(numfanoph), 0) AS declared, (
        SELECT count(*) FROM mosquitoes m
        WHERE m.mrccode = r.mrccode AND coalesce(m.session_id, '') = coalesce(r.session_id, '') AND CASE
            WHEN r.datasource = '2' THEN r.session_id != ''
            ELSE coalesce(m.clocation, '') = coalesce(r.clocation, '') AND concat(r.session_id, r.clocation) != ''
        END
    ) AS actual
    FROM collections r
), inherited (r, field, own, due) AS (
    SELECT r, 'clocation', r.clocation, (
        SELECT c.clocation FROM collections c
        WHERE c.mrccode = r.mrccode AND c.session_id = r.session_id AND c.datasource IS DISTINCT FROM '2'
        ORDER BY c.uniqueid NULLS LAST, c.clocation NULLS LAST, c.hhid NULLS LAST LIMIT 1
    ) FROM mosquitoes r
    UNION ALL
    SELECT r, 'hhid', r.hhid, (
        SELECT c.hhid FROM collections c WHERE c.mrccode = r.mrccode AND c.session_id = r.session_id
        ORDER BY c.uniqueid NULLS LAST, c.clocation NULLS LAST, c.hhid NULLS LAST LIMIT 1
    ) FROM mosquitoes r
), numberings AS (
    SELECT mrccode, session_id, list(serial ORDER BY serial) AS serials
    FROM persons WHERE session_id != '' AND serial IS NOT NULL GROUP BY mrccode, session_id
), flagged (family, check_name, severity, field, r) AS (
    SELECT 'dates_durations', 'impossible_duration', 'ERROR', 'stoptime', r
    FROM records r WHERE form LIKE 'ento%' AND stopped < started
    UNION ALL SELECT 'dates_durations', 'duration_too_long', 'WARNING', 'stoptime', r
    FROM collections r WHERE stopped > started + INTERVAL 12 HOUR
    UNION ALL SELECT 'assay_consistency', 'dead_exceeds_tested', 'ERROR', 'numdead', r
    FROM records r WHERE as_number(numdead) > tested
    UNION ALL SELECT 'assay_consistency', 'kd_exceeds_tested', 'ERROR', 'numkd', r FROM records r
        WHERE as_number(numkd) > tested
    UNION ALL SELECT 'assay_consistency', 'pct_inconsistency', 'WARNING', 'pctmortality', r
    FROM records r WHERE tested > 0 AND abs(as_number(pctmortality) - as_number(numdead) / tested * 100) > 0.1
    UNION ALL SELECT 'assay_consistency', 'pct_inconsistency', 'WARNING', 'pctkd', r
    FROM records r WHERE tested > 0 AND abs(as_number(pctkd) - as_number(numkd) / tested * 100) > 0.1
    UNION ALL SELECT 'observation_patterns', 'obs_missing_hours', 'WARNING', 'obs_*', r
    FROM persons r WHERE list_bool_or([night[i] IS NULL AND list_count(night[i:]) > 0 FOR i IN range(1, 19)])
    UNION ALL SELECT 'observation_patterns', 'away_entire_night', 'WARNING', 'obs_*', r
    FROM persons r WHERE list_min(night) = 5 AND list_max(night) = 5
    UNION ALL SELECT 'observation_patterns', 'asleep_entire_night', 'WARNING', 'obs_*', r
    FROM persons r WHERE list_min(night) = 3 AND list_max(night) = 3
    UNION ALL SELECT 'observation_patterns', 'obs_transition_net_out_net', 'WARNING', 'obs_*', r
    FROM persons r WHERE list_bool_or([night[i] = 1 AND night[i + 1] = 2 AND night[i + 2] = 1 FOR i IN range(1, 17)])
    UNION ALL SELECT 'observation_patterns', 'infant_away_night', 'WARNING', 'age', r
    FROM persons r WHERE as_number(age) < 1 AND list_contains(night[6:14], 5)
    UNION ALL SELECT 'duplicate_keys', 'duplicate_uniqueid', 'ERROR', 'uniqueid', r
    FROM records r WHERE form NOT IN ('ento_collection', 'pheno_site') AND NOT is_blank(uniqueid)
    QUALIFY count(*) OVER (PARTITION BY form, mrccode, uniqueid) > 1
    UNION ALL SELECT 'duplicate_keys', 'duplicate_barcode', 'ERROR', 'mosq_barcode', r
    FROM mosquitoes r WHERE NOT is_blank(mosq_barcode) QUALIFY count(*) OVER (PARTITION BY mrccode, mosq_barcode) > 1
    UNION ALL SELECT 'duplicate_keys', 'duplicate_collection_key', 'ERROR', 'uniqueid', r
    FROM collections r WHERE NOT is_blank(uniqueid) AND NOT is_blank(clocation)
    QUALIFY count(*) OVER (PARTITION BY mrccode, as_trimmed(uniqueid), as_trimmed(clocation)) > 1
    UNION ALL SELECT 'duplicate_keys', 'duplicate_hhid_per_date', 'ERROR', 'hhid', r
    FROM households r QUALIFY count(*) OVER (PARTITION BY mrccode, hhid, dateofobservation) > 1
    UNION ALL SELECT 'duplicate_keys', 'duplicate_session_datasource', 'WARNING', 'session_id', r
    FROM collections r QUALIFY count(*) OVER (PARTITION BY mrccode, session_id, datasource, clocation) > 1
    UNION ALL SELECT 'orphans', 'orphan_mosquito', 'ERROR', 'session_id', r
    FROM mosquitoes r WHERE mrccode IN (SELECT mrccode FROM collections)
        AND NOT EXISTS (FROM collections c WHERE c.mrccode = r.mrccode AND c.session_id = coalesce(r.session_id, ''))
    UNION ALL SELECT 'orphans', 'orphan_assay', 'ERROR', 'site_id', r
    FROM records r WHERE form = 'pheno_assay' AND EXISTS (FROM silver_pheno_site)
        AND NOT EXISTS (FROM silver_pheno_site s WHERE s.site_id = coalesce(r.site_id, ''))
    UNION ALL SELECT 'parent_attributes', 'mosquito_' || field || '_null', 'WARNING', field, r
    FROM inherited WHERE due IS NOT NULL AND own IS NULL
    UNION ALL SELECT 'parent_attributes', 'mosquito_' || field || '_mismatch', 'ERROR', field, r FROM inherited
        WHERE own != due
    UNION ALL SELECT 'child_counts', 'null_declared_count', 'WARNING', 'numfanoph', r FROM collections r
        WHERE numfanoph IS NULL
    UNION ALL SELECT 'child_counts', 'unexpected_child_records', 'ERROR', 'numfanoph', r
    FROM counted WHERE declared = 0 AND actual > 0
    UNION ALL SELECT 'child_counts', 'missing_child_records', 'WARNING', 'numfanoph', r
    FROM counted WHERE declared >= 1 AND actual = 0
    UNION ALL SELECT 'child_counts', 'count_mismatch', 'ERROR', 'numfanoph', r
    FROM counted WHERE declared >= 1 AND actual > 0 AND declared != actual
    UNION ALL SELECT 'sleeprooms_vary', 'sleeprooms_inconsistent_across_visits', 'WARNING', 'numsleeprooms', r
    FROM households r WHERE hhid IS NOT NULL
    QUALIFY count(DISTINCT as_number(numsleeprooms)) OVER (PARTITION BY mrccode, hhid) > 1
    UNION ALL SELECT 'person_numbering', 'individualnum_not_sequential', 'WARNING', 'individualnum', r
    FROM persons r JOIN numberings n ON n.mrccode = r.mrccode AND n.session_id = r.session_id
    WHERE serials != range(1, len(serials) + 1)::DOUBLE[] AND NOT (len(serials) > 1 AND serials[1] = serials[-1])
    UNION ALL SELECT 'household_vs_persons', 'under_net_no_bednets', 'ERROR', 'numhangbednets', r
    FROM persons r WHERE list_contains(night, 1) AND EXISTS (
        FROM households h WHERE h.mrccode = r.mrccode AND h.session_id = r.session_id
            AND as_number(h.numhangbednets) = 0
    )
)
SELECT family, check_name, severity, field, r.form, r.mrccode, r.hhid, r.session_id, r.clocation FROM flagged
