-- The report without the sentence in its column "detail".
WITH entries AS (
    SELECT
        *,
        check_name NOT IN ('null_declared_count', 'invalid_barcode_format', 'duplicate_barcode')
            AND family NOT IN ('count_outliers', 'missing_nights')
            AND (check_name != 'person_count_vs_numpeople' OR weight = 0) AS named,
        check_name NOT IN ('malformed_session_id', 'mosquito_clocation_null', 'mosquito_hhid_null') AS located,
        nullif(as_trimmed(hhid), '') AS household,
        nullif(as_trimmed(session_id), '') AS visit,
        trunc(as_number(clocation))::HUGEINT AS code,
        CASE code WHEN 1 THEN 'outdoor' WHEN 2 THEN 'indoor' ELSE code::VARCHAR END AS place
    FROM all_flags
)
SELECT
    form, check_name, severity, coalesce(site, '') AS site, mrccode, field, qualifier,
    sum(weight)::BIGINT AS record_count,
    coalesce(string_agg(DISTINCT household, ', ' ORDER BY household) FILTER (named), '') AS hhid,
    coalesce(string_agg(DISTINCT visit, ', ' ORDER BY visit) FILTER (named), '') AS session_id,
    coalesce(string_agg(DISTINCT place, ' & ' ORDER BY place) FILTER (located), '') AS clocation
FROM entries LEFT JOIN study_sites USING (mrccode)
GROUP BY ALL
