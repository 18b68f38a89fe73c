-- The silver rows of all six forms.
WITH survivors AS (
    SELECT *, CASE
        WHEN form = 'hbo_person'
            AND answers[1] IN (SELECT answers[1] FROM ranked_records WHERE dropped AND form = 'hbo_person')
        THEN as_number(individualnum)
    END AS old_number
    FROM ranked_records
    WHERE NOT dropped
    QUALIFY list_bool_or([is_blank(part) FOR part IN logical_key])
        OR standing = min(standing) OVER (PARTITION BY form, logical_key)
), renumbered AS (
    SELECT *, row_number() OVER (PARTITION BY form, answers[1] ORDER BY old_number NULLS LAST, standing) AS new_number
    FROM survivors
)
SELECT
    form,
    map(names || ['run_uuid', 'file_name', 'file_path', 'country', 'community'], [
        CASE
            WHEN name IN ('aspirations_method', 'rain', 'windforce') THEN coalesce(answers[i], '-6')
            WHEN name = 'individualnum' AND old_number IS NOT NULL THEN new_number::VARCHAR
            ELSE answers[i]
        END
        FOR name, i IN names
    ] || lineage) AS record,
    extracted_at
FROM renumbered
