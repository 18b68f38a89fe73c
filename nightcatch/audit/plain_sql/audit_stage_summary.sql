SELECT DISTINCT
    run_id,
    stage,
    CASE WHEN success THEN 'OK' WHEN error_text = 'skipped' THEN 'SKIP' ELSE 'FAIL' END AS status,
    IF(success, rows_written::BIGINT, NULL) AS rows_written,
    IF(
        run_id IN (SELECT run_id FROM run_log WHERE NOT success AND error_text IS DISTINCT FROM 'skipped'),
        'FAILED',
        'Run complete'
    ) AS run_status
FROM run_log
