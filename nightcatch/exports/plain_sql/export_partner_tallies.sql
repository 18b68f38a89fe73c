WITH caught AS (
    SELECT label, session_id, coalesce(as_number(grossspecies), 0) AS code FROM export_visits_mosquitoes
)
SELECT
    label, session_id, count(code) AS mosquitoes,
    count(*) FILTER (code = 1) AS species_1, count(*) FILTER (code = 2) AS species_2,
    count(*) FILTER (code = 3) AS species_3, count(*) FILTER (code = 4) AS species_4,
    count(*) FILTER (code = 5) AS species_5, count(*) FILTER (code = 6) AS species_6,
    count(*) FILTER (code = 7) AS species_7, count(*) FILTER (code = 8) AS species_8,
    count(*) FILTER (code = 9) AS species_9, count(*) FILTER (code NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9)) AS species_other
FROM (SELECT DISTINCT label, session_id FROM export_visits_collections) LEFT JOIN caught USING (label, session_id)
WHERE session_id IS NOT NULL AND EXISTS (FROM silver_mosquito)
GROUP BY label, session_id
