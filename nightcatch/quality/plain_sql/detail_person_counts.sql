SELECT
    h.mrccode, coalesce(site, '') AS site, h.session_id, h.hhid, h.dateofobservation, numpeople AS declared_numpeople,
    count(p.uniqueid) AS person_records,
    count(p.uniqueid) - as_integer(numpeople) AS discrepancy
FROM silver_household h
LEFT JOIN silver_person p ON p.session_id = h.session_id
LEFT JOIN study_sites s ON s.mrccode = h.mrccode
WHERE regexp_full_match(numpeople, '[0-9]+')
GROUP BY h.mrccode, site, h.session_id, h.hhid, h.dateofobservation, numpeople
HAVING discrepancy != 0
