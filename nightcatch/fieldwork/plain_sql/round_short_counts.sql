WITH nights AS (
    SELECT mrccode, site, round, night, day,
        count(DISTINCT hhid) FILTER (as_number(clocation) = 2) AS indoor,
        count(DISTINCT hhid) FILTER (as_number(clocation) = 1) AS outdoor
    FROM spell_collections WHERE datasource = '1' AND night <= 2 GROUP BY ALL
)
SELECT mrccode, site, round, 'HLC' AS collection_type, day::VARCHAR AS date_text, clocation,
    format('missing night {} {} ({}/6 HH)', night, clocation, households) AS status
FROM nights UNPIVOT (households FOR clocation IN (indoor, outdoor)) WHERE households < 6
UNION ALL
SELECT mrccode, site, round, 'HLC', hlc_dates, '', 'missing night 2 entirely' FROM round_status
    WHERE hlc_dates NOT LIKE '%/%'
UNION ALL
SELECT mrccode, site, round, 'HBO', hbo_dates, '', format('HBO incomplete ({}/6 HH)', hbo_hh) FROM round_status
    WHERE hbo_hh < 6
