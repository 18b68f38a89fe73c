WITH paired AS (
    SELECT run_id, layer, table_name, row_count::BIGINT AS row_count,
        lag(row_count::BIGINT) OVER (PARTITION BY layer, table_name ORDER BY counted_at, run_id) AS previous_count
    FROM row_count_log
)
SELECT
    *,
    IF(previous_count > 0, (previous_count - row_count) / previous_count, NULL) AS drop_fraction,
    coalesce(drop_fraction >= 0.25, false) AS drop_alert,
    count(DISTINCT row_count) FILTER (layer IN ('silver', 'gold', 'stable')) OVER (PARTITION BY run_id, table_name) > 1
        AS layer_mismatch
FROM paired
