SELECT
    CASE
        WHEN f.mrccode IN (SELECT unnest(mrc_codes) FROM site_clusters) THEN 'no_recipients'
        WHEN f.mrccode = '' THEN 'no_site'
        ELSE 'no_cluster'
    END AS reason,
    coalesce(s.site, '') AS site,
    f.*
FROM quality_findings f LEFT JOIN study_sites s ON s.mrccode = f.mrccode
WHERE NOT EXISTS (FROM site_clusters WHERE len(recipients) > 0 AND list_contains(mrc_codes, f.mrccode))
