SELECT
    c.mrccode, c.site, c.session_id, c.hhid, c.dateofcollection,
    CASE c.clocation WHEN '1' THEN 'Outdoor' WHEN '2' THEN 'Indoor' ELSE c.clocation END AS location,
    m.mosquito_number, m.chour, m.grossspecies, m.abdstatus, m.mosq_barcode
FROM miscounted_collections c
JOIN gold_mosquito m ON m.session_id = c.session_id AND m.clocation IS NOT DISTINCT FROM c.clocation
