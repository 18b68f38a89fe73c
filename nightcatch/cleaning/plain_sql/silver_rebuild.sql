WITH renamed AS (
    SELECT * FROM session_rule_trail QUALIFY row_number() OVER (PARTITION BY row_id
        ORDER BY rule_id DESC NULLS LAST) = 1
), sizes AS (
    SELECT
        f.form,
        (SELECT count(*) FROM raw_records WHERE form = f.form) AS loaded,
        (SELECT count(DISTINCT (answers, lineage, extracted_at)) FROM renamed WHERE form = f.form) AS different,
        (SELECT count(*) FROM last_loaded_records WHERE form = f.form) AS records,
        (
            SELECT count(*) FROM last_loaded_records l SEMI JOIN correction_rules x
                ON x.kind = 'exclusion' AND x.form = l.form AND x.uniqueid = l.uniqueid
            WHERE l.form = f.form
        ) AS excluded,
        (SELECT count(*) FROM silver_records WHERE form = f.form) AS silver_rows
    FROM form_names f
)
SELECT
    form,
    loaded AS bronze_rows,
    loaded - different AS exact_duplicates,
    different - records AS key_duplicates,
    excluded,
    records - excluded - silver_rows AS logical_duplicates,
    silver_rows
FROM sizes
