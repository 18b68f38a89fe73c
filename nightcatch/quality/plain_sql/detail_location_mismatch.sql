SELECT
    m.mrccode, coalesce(site, '') AS site, m.session_id, m.hhid,
    CASE m.clocation WHEN '1' THEN 'Outdoor' WHEN '2' THEN 'Indoor' ELSE m.clocation END AS mosquito_clocation,
    CASE c.clocation WHEN '1' THEN 'Outdoor' WHEN '2' THEN 'Indoor' ELSE c.clocation END AS collection_clocation
FROM silver_mosquito m
JOIN silver_collection c ON c.session_id = m.session_id AND c.clocation != m.clocation
LEFT JOIN study_sites s ON s.mrccode = m.mrccode
WHERE c.datasource IS DISTINCT FROM '2'
