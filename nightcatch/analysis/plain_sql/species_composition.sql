WITH firsts AS (
    SELECT session_id, IF(datasource = '1', 'hlc', 'aspirations') AS method, mrccode, as_day(dateofcollection) AS day
    FROM silver_collection SEMI JOIN study_sites USING (mrccode)
    WHERE datasource IN ('1', '2') AND NOT is_blank(session_id) AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY mrccode, day, datasource) = 1
), levels AS (
    SELECT session_id, method, 'month' AS level, mrccode, left(day::VARCHAR, 7) AS month FROM firsts
    UNION ALL SELECT session_id, method, 'site', mrccode, '' FROM firsts
    UNION ALL SELECT session_id, method, 'study', '', '' FROM firsts
), caught AS (
    SELECT session_id, IF(as_number(grossspecies) IN (1, 2, 3, 4, 5, 6, 7, 8, 9), as_number(grossspecies), 0) AS code
    FROM silver_mosquito
)
SELECT method, level, mrccode, month, species::INTEGER AS species, count(DISTINCT l.session_id) AS sessions,
    count(code) AS mosquitoes, mosquitoes / sessions AS per_session,
    mosquitoes / nullif(sum(mosquitoes) OVER (PARTITION BY method, level, mrccode, month), 0) AS share
FROM levels l CROSS JOIN range(10) codes(species)
LEFT JOIN caught c ON c.session_id = l.session_id AND code = species
GROUP BY method, level, mrccode, month, species
