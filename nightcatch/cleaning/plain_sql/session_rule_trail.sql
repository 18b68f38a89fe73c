-- Every raw row as loaded, and again after each session rule that matches it.
WITH RECURSIVE session_rules AS (
    SELECT *, list_concat([{'field': 'session_id', 'value': correct_session_id}], coalesce(correct_fields, [])) AS fixes
    FROM correction_rules
    WHERE kind = 'session'
), trail AS (
    SELECT *, NULL::BIGINT AS rule_id FROM raw_records
    UNION ALL
    SELECT t.* REPLACE (
        [
            list_concat([t.answers[i]], [fix.value FOR fix IN r.fixes IF fix.field = name AND name != 'uniqueid'])[-1]
            FOR name, i IN t.names
        ] AS answers,
        r.rule_id AS rule_id
    )
    FROM trail t
    JOIN session_rules r ON r.form = t.form AND r.session_id = t.answers[list_position(t.names, 'session_id')]
    WHERE (t.rule_id IS NULL OR r.rule_id > t.rule_id)
        AND (r.clocation IS NULL OR t.form LIKE 'hbo%' OR r.clocation = t.answers[list_position(t.names, 'clocation')])
    QUALIFY row_number() OVER (PARTITION BY t.row_id ORDER BY r.rule_id) = 1
)
SELECT * FROM trail
