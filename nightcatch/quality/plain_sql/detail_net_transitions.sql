WITH nights AS (
    SELECT *, list_value(*COLUMNS('^obs_')) AS hours FROM gold_person
), read AS (
    SELECT *, [as_number(code) FOR code IN hours] AS a, [n FOR n IN a IF n IS NOT NULL] AS b FROM nights
)
SELECT
    h.mrccode, p.session_id, p.hhid, p.dateofobservation, individualnum, age, gender, hours,
    list_contains([a[i] = 1 AND a[i + 1] = 2 AND a[i + 2] = 1 FOR i IN range(1, 17)], true) AS net_out_net,
    list_contains([b[i] = 1 AND b[i + 1] = 3 AND b[i + 2] = 1 FOR i IN range(1, 17)], true) AS net_asleep_net
FROM read p LEFT JOIN silver_household h ON h.session_id = p.session_id
WHERE net_out_net OR net_asleep_net
