SELECT r.*, h.hhid, as_day(h.dateofobservation) AS day
FROM (SELECT DISTINCT mrccode, site, round, first_day, last_day FROM spell_collections WHERE datasource = '1') r
JOIN silver_household h ON h.mrccode = r.mrccode AND as_day(h.dateofobservation) BETWEEN first_day - 3 AND last_day + 3
