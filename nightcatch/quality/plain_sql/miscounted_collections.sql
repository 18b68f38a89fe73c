SELECT c.*, coalesce(s.site, '') AS site, as_number(c.numfanoph) AS females, (
    SELECT count(*) FROM silver_mosquito m
    WHERE m.session_id IS NOT DISTINCT FROM c.session_id AND m.clocation IS NOT DISTINCT FROM c.clocation
) AS recorded
FROM silver_collection c LEFT JOIN study_sites s ON s.mrccode = c.mrccode
WHERE females >= 1 AND females != recorded
