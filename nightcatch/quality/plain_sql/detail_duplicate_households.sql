SELECT
    h.mrccode, coalesce(site, '') AS site, session_id, hhid, dateofobservation,
    numpeople, numsleeprooms, numsleepareas, numhangbednets, starttime, lastmod
FROM silver_household h LEFT JOIN study_sites s ON s.mrccode = h.mrccode
WHERE EXISTS (
    FROM silver_household o WHERE o.hhid = h.hhid AND o.dateofobservation = h.dateofobservation
        AND o.uniqueid != h.uniqueid
)
