SELECT DISTINCT mrccode, site, round, hhid, first_day || ' / ' || last_day AS date_text,
    'HBO missing for this HH' AS status
FROM spell_collections ANTI JOIN aligned_observations USING (mrccode, round, hhid)
WHERE datasource = '1' AND hhid IS NOT NULL
UNION ALL
SELECT mrccode, site, round, hhid, day::VARCHAR,
    'wrong date: entered ' || day || ', expected a collection night in ' || first_day || ' / ' || last_day
FROM aligned_observations ANTI JOIN (FROM spell_collections WHERE datasource = '1') USING (mrccode, round, day)
