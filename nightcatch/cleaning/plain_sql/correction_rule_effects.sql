SELECT r.rule_id, r.kind, r.form, CASE
    WHEN kind IN ('record', 'exclusion')
    THEN (SELECT count(*) FROM last_loaded_records l WHERE l.form = r.form AND l.uniqueid = r.uniqueid)
    ELSE (SELECT count(*) FROM session_rule_trail t WHERE t.rule_id = r.rule_id)
END AS matched_rows
FROM correction_rules r
