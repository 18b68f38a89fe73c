-- What the model of the expected catch learns from.
SELECT mrccode, left(dateofcollection, 7) AS month, clocation, count(*) AS records,
    sum(as_integer(numfanoph))::BIGINT AS observed
FROM silver_collection JOIN study_sites USING (mrccode)
WHERE datasource = '1' AND clocation IN ('1', '2') AND as_integer(numfanoph) >= 0
    AND as_day(dateofcollection) BETWEEN DATE '2026-04-13' AND DATE '2026-10-15'
GROUP BY ALL
