WITH households AS (
    SELECT mrccode, site, hhid, list(DISTINCT dateofcollection ORDER BY dateofcollection) AS nights
    FROM export_visits_collections JOIN study_sites USING (mrccode) WHERE label = 'hlc' GROUP BY ALL
)
SELECT
    mrccode, site, hhid, len(nights)::INTEGER AS night_count,
    max(len(nights)) OVER (PARTITION BY mrccode)::INTEGER AS site_max_nights,
    nights[1] AS first_night, nights[-1] AS last_night, nights
FROM households
QUALIFY night_count < site_max_nights
