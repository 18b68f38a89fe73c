-- Collections with their date and their whole catch. A count that is no integer adds nothing.
SELECT
    *,
    as_day(dateofcollection) AS collection_date,
    as_integer(string(
        coalesce(as_integer(numfanoph), 0L) + coalesce(as_integer(nummanoph), 0L) + coalesce(as_integer(numculex), 0L)
    )) AS total_mosquito_count
FROM silver_ento_collection
