-- The corrected records of all six forms, with their logical key, their standing and whether they are dropped.
WITH record_rules AS (
    SELECT form, uniqueid, flatten(list(coalesce(correct_fields, []) ORDER BY rule_id)) AS fixes
    FROM correction_rules
    WHERE kind = 'record'
    GROUP BY form, uniqueid
), fixed AS (
    SELECT
        l.* REPLACE ([
            list_concat(
                [l.answers[i]], [fix.value FOR fix IN coalesce(r.fixes, []) IF fix.field = name AND name != 'uniqueid']
            )[-1]
            FOR name, i IN l.names
        ] AS answers),
        EXISTS (FROM correction_rules x WHERE kind = 'exclusion' AND x.form = l.form
            AND x.uniqueid = l.uniqueid) AS dropped
    FROM last_loaded_records l
    LEFT JOIN record_rules r ON r.form = l.form AND r.uniqueid = l.uniqueid
), keyed AS (
    SELECT
        *,
        CASE form
            WHEN 'ento_collection' THEN [answers[1], answers[3], answers[6]]
            WHEN 'ento_mosquito' THEN [answers[13]]
            WHEN 'hbo_household' THEN [answers[1]]
            WHEN 'hbo_person' THEN [answers[1], answers[4]]
            ELSE ['']
        END AS logical_key,
        answers[-1] AS lastmod,
        answers[4] AS individualnum
    FROM fixed
)
SELECT *, row_number() OVER (
    ORDER BY as_time(lastmod) DESC NULLS LAST, extracted_at DESC, file_name DESC, uniqueid DESC NULLS LAST,
        [coalesce('+' || answer, '') FOR answer IN answers] DESC, lineage DESC
) AS standing
FROM keyed
