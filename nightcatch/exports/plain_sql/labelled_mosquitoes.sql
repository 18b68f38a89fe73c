-- The mosquitoes, recoded, once for each label that their session has.
SELECT
    label, session_id, hhid, dateofcollection, IF(label = 'aspirations', '-9', clocation) AS clocation, mrccode,
    sitecode, mosqnum, chour, grossspecies, abdstatus, mosq_barcode,
    IF(label = 'hlc', '-9', aspirations_method) AS aspirations_method, uniqueid, starttime, stoptime
FROM silver_mosquito JOIN (SELECT DISTINCT label, session_id FROM labelled_collections) USING (session_id)
