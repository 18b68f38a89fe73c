SELECT
    cluster_id, coalesce(supervisor, 'Cluster ' || cluster_id) AS supervisor, severity, mrccode, site, check_name,
    count(*) AS issue_rows
FROM quality_report JOIN site_clusters ON list_contains(mrc_codes, mrccode)
WHERE len(recipients) > 0
GROUP BY ALL
