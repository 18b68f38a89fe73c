WITH copies AS (
    SELECT *, IF(form = 'ento_collection', answers[3], NULL) AS clocation FROM raw_records
), paired AS (
    SELECT *, lag(answers) OVER (
        PARTITION BY form, uniqueid, clocation
        ORDER BY extracted_at, file_name, [coalesce('+' || answer, '') FOR answer IN answers], lineage
    ) AS earlier
    FROM copies
    WHERE NOT is_blank(uniqueid) AND (form != 'ento_collection' OR NOT is_blank(clocation))
)
FROM (
    SELECT form, uniqueid, clocation, unnest(names) AS field, unnest(earlier) AS old_value,
        unnest(answers) AS new_value, file_name
    FROM paired WHERE earlier IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
