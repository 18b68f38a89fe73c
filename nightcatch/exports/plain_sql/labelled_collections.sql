-- The collections that can be exported, recoded, before any are chosen by their day.
SELECT
    CASE datasource WHEN '1' THEN 'hlc' WHEN '2' THEN 'aspirations' ELSE 'ds' || datasource END AS label,
    session_id, dateofcollection, IF(datasource = '2', '-9', clocation) AS clocation, mrccode, hhid, datasource,
    numfanoph, nummanoph, numculex, IF(datasource = '1', '-9', aspirations_method) AS aspirations_method,
    coalesce(try_cast(trunc(as_number(rain)) AS INTEGER), -6) AS rain,
    coalesce(try_cast(trunc(as_number(windforce)) AS INTEGER), -6) AS windforce,
    uniqueid, starttime, stoptime
FROM silver_collection
WHERE hhid IS NOT NULL AND datasource != '' AND as_day(dateofcollection) IS NOT NULL
