WITH sessions AS (
    SELECT DISTINCT mrccode, clocation, session_id, unnest(range(3, 15))::INTEGER AS chour
    FROM silver_collection JOIN study_sites USING (mrccode)
    WHERE datasource = '1' AND clocation IN ('1', '2') AND NOT is_blank(session_id)
)
SELECT
    s.mrccode, IF(s.clocation = '1', 'outdoor', 'indoor') AS location, s.chour,
    count(DISTINCT s.session_id) AS sessions, count(m.session_id) AS mosquitoes,
    count(m.session_id) / count(DISTINCT s.session_id) AS rate
FROM sessions s
LEFT JOIN silver_mosquito m ON m.session_id = s.session_id AND m.clocation = s.clocation
    AND as_number(m.chour) = s.chour
GROUP BY s.mrccode, s.clocation, s.chour
