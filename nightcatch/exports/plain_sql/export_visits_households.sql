SELECT
    session_id, mrccode, hhid, dateofobservation, numsleeprooms, numsleepareas, numhangbednets, numpeople,
    uniqueid, starttime, stoptime
FROM silver_household
WHERE hhid IS NOT NULL AND as_day(dateofobservation) IS NOT NULL
QUALIFY dense_rank() OVER (PARTITION BY hhid ORDER BY as_day(dateofobservation)) <= 3
