-- Mosquitoes with their date and a usable number: where a tablet repeated a number, the order of entry decides.
SELECT
    *,
    as_day(dateofcollection) AS collection_date,
    coalesce(repeat_position, as_integer(mosqnum)) AS mosquito_number
FROM numbered_ento_mosquito
