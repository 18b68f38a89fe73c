SELECT
    *,
    as_day(dateofcollection) AS collection_date,
    IF(
        count(*) OVER (PARTITION BY session_id, mosqnum) > 1,
        row_number() OVER (PARTITION BY session_id ORDER BY starttime NULLS LAST, uniqueid NULLS LAST, m)::INTEGER,
        as_integer(mosqnum)
    ) AS mosquito_number
FROM silver_mosquito m
