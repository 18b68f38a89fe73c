WITH catches AS (
    SELECT mrccode, field, IF(clocation = '1', 'outdoor', 'indoor') AS location, session_id, hhid, dateofcollection,
        uniqueid, as_number(typed) AS observed
    FROM silver_collection UNPIVOT (typed FOR field IN (numfanoph, nummanoph, numculex))
    WHERE mrccode IS NOT NULL AND hhid IS NOT NULL AND clocation IN ('1', '2') AND observed IS NOT NULL
), fenced AS (
    SELECT *, count(*) OVER own AS size, quantile_cont(observed, 0.25) OVER own AS q1,
        quantile_cont(observed, 0.75) OVER own AS q3
    FROM catches WINDOW own AS (PARTITION BY mrccode, hhid, location, field)
), flagged AS (
    SELECT *, q3 + 1.5 * (q3 - q1) AS upper_fence,
        dense_rank() OVER (PARTITION BY mrccode, field, location ORDER BY observed DESC) AS place
    FROM fenced WHERE size >= 10 AND q3 > q1 AND observed > upper_fence
)
SELECT mrccode, coalesce(site, '') AS site, field, location, session_id, hhid, dateofcollection, uniqueid, observed,
    upper_fence, IF(place <= 5, place, NULL)::INTEGER AS example_rank
FROM flagged LEFT JOIN study_sites USING (mrccode)
