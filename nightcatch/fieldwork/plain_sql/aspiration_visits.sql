SELECT mrccode, site, dates AS asp_dates, count(DISTINCT hhid) AS asp_hh
FROM spell_collections WHERE datasource = '2' AND aspiration
GROUP BY ALL
