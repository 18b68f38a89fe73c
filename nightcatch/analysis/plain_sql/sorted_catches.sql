-- The values whose quartiles are sketched.
SELECT mrccode, clocation, field, list(as_integer(typed) ORDER BY as_integer(typed)) AS caught
FROM silver_collection UNPIVOT (typed FOR field IN (numfanoph, nummanoph, numculex))
WHERE mrccode IS NOT NULL AND clocation IN ('1', '2') AND as_integer(typed) IS NOT NULL
GROUP BY ALL
