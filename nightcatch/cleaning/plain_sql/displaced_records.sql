WITH competing AS (
    SELECT *, min(standing) OVER (PARTITION BY form, logical_key) AS best
    FROM ranked_records
    WHERE NOT dropped AND NOT list_bool_or([is_blank(part) FOR part IN logical_key])
), pairs AS (
    SELECT l, k, [i FOR i IN range(1, len(l.answers) - 5) IF l.answers[i] IS DISTINCT FROM k.answers[i]] AS places
    FROM competing l JOIN competing k ON k.standing = l.best
    WHERE l.standing != l.best
)
SELECT
    l.form, l.logical_key AS key_values, l.uniqueid, l.lastmod, l.file_name,
    k.uniqueid AS kept_uniqueid, k.lastmod AS kept_lastmod, k.file_name AS kept_file_name,
    list_select(l.names, places) AS fields,
    list_select(l.answers, places) AS lost_values,
    list_select(k.answers, places) AS kept_values
FROM pairs
