WITH parents AS (
    SELECT mrccode, hhid, as_day(dateofcollection) AS night, clocation AS part, session_id,
        as_integer(numfanoph) AS stated
    FROM silver_collection WHERE datasource = '1' AND clocation IN ('1', '2')
    UNION ALL
    SELECT mrccode, hhid, as_day(dateofobservation), 'home', session_id, as_integer(numhangbednets)
    FROM silver_household
), children AS (
    SELECT clocation AS part, session_id, false AS under_net FROM silver_mosquito WHERE clocation IN ('1', '2')
    UNION ALL
    SELECT 'home', session_id, list_contains([as_number(code) FOR code IN hours], 1)
    FROM (SELECT session_id, list_value(*COLUMNS('^obs_')) AS hours FROM silver_person)
), counted AS (
    SELECT mrccode, hhid, night, part, count(under_net) AS records, count(*) FILTER (under_net) AS users
    FROM (SELECT DISTINCT * EXCLUDE (stated) FROM parents)
    LEFT JOIN (FROM children WHERE NOT is_blank(session_id)) USING (part, session_id)
    GROUP BY ALL
)
SELECT
    mrccode, site, hhid, night,
    (sum(stated) FILTER (part = '2' AND stated >= 0))::BIGINT AS indoor_declared,
    max(records) FILTER (part = '2') AS indoor_recorded,
    (sum(stated) FILTER (part = '1' AND stated >= 0))::BIGINT AS outdoor_declared,
    max(records) FILTER (part = '1') AS outdoor_recorded,
    max(stated) FILTER (part = 'home' AND stated >= 0) AS nets,
    max(records) FILTER (part = 'home') AS residents,
    max(users) FILTER (part = 'home') AS net_users
FROM parents JOIN counted USING (mrccode, hhid, night, part) JOIN study_sites USING (mrccode)
WHERE NOT is_blank(hhid)
GROUP BY ALL
