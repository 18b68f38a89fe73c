WITH counted AS (
    SELECT
        mrccode, site, session_id, hhid,
        coalesce(regexp_extract(session_id, '(?s)-(.*)', 1), '') AS date_text,
        try_cast(as_trimmed(numpeople) AS BIGINT) AS expected,
        (SELECT count(*) FROM silver_person p WHERE p.session_id = h.session_id) AS actual
    FROM silver_household h JOIN study_sites USING (mrccode)
    WHERE regexp_full_match(as_trimmed(numpeople), '[+-]?[0-9]+')
)
SELECT *, format('person count mismatch: {} entered, {} expected', actual, expected) AS status
FROM counted WHERE actual != expected
