WITH RECURSIVE labels AS (
    SELECT DISTINCT uniqueid, mosq_barcode FROM ento_mosquito WHERE NOT is_blank(uniqueid)
        AND NOT is_blank(mosq_barcode)
), links AS (
    SELECT DISTINCT a.uniqueid AS one, b.uniqueid AS other
    FROM labels a JOIN labels b ON a.mosq_barcode = b.mosq_barcode AND a.uniqueid != b.uniqueid
), reachable AS (
    SELECT one, other FROM links
    UNION
    SELECT r.one, l.other FROM reachable r JOIN links l ON l.one = r.other
), members AS (
    SELECT one AS uniqueid, min(other) AS group_id FROM reachable GROUP BY one
), sizes AS (
    SELECT group_id, count(DISTINCT uniqueid) AS group_records, count(DISTINCT mosq_barcode) AS group_barcodes
    FROM members JOIN labels USING (uniqueid) GROUP BY group_id
)
FROM members JOIN sizes USING (group_id)
