SELECT
    mrccode, site, session_id, hhid, dateofcollection,
    CASE clocation WHEN '1' THEN 'Outdoor' WHEN '2' THEN 'Indoor' END AS location,
    numfanoph AS declared,
    recorded,
    try_cast(recorded - try_cast(trunc(females) AS HUGEINT) AS BIGINT) AS discrepancy
FROM miscounted_collections
