SELECT
    *,
    as_day(dateofcollection) AS collection_date,
    try_cast(
        coalesce(as_integer(numfanoph), 0)::BIGINT + coalesce(as_integer(nummanoph),
            0) + coalesce(as_integer(numculex), 0)
        AS INTEGER
    ) AS total_mosquito_count
FROM silver_collection
