WITH RECURSIVE starts AS (
    SELECT DISTINCT form, session_id, unnest(IF(form LIKE 'ento%', ['1', '2', 'none'], ['none'])) AS start_clocation
    FROM correction_rules
    WHERE kind = 'session' AND session_id IS NOT NULL
        AND form IN ('ento_collection', 'ento_mosquito', 'hbo_household', 'hbo_person')
), trail AS (
    SELECT
        *,
        session_id AS final_session_id,
        nullif(start_clocation, 'none') AS final_clocation,
        0 AS rules_applied,
        NULL::BIGINT AS rule_id
    FROM starts
    UNION ALL
    SELECT
        t.form,
        t.session_id,
        t.start_clocation,
        ([r.correct_session_id] || [fix.value FOR fix IN coalesce(correct_fields, []) IF fix.field = 'session_id'])[-1],
        IF(
            t.form LIKE 'ento%',
            ([t.final_clocation] || [fix.value FOR fix IN coalesce(correct_fields, []) IF fix.field = 'clocation'])[-1],
            NULL
        ),
        t.rules_applied + 1,
        r.rule_id
    FROM trail t
    JOIN correction_rules r ON r.kind = 'session' AND r.form = t.form AND r.session_id = t.final_session_id
    WHERE (t.rule_id IS NULL OR r.rule_id > t.rule_id)
        AND (r.clocation IS NULL OR t.form LIKE 'hbo%' OR r.clocation = t.final_clocation)
    QUALIFY row_number() OVER (PARTITION BY t.form, t.session_id, t.start_clocation ORDER BY r.rule_id) = 1
)
SELECT * EXCLUDE (rule_id)
FROM trail
QUALIFY rules_applied = max(rules_applied) OVER (PARTITION BY form, session_id, start_clocation)
