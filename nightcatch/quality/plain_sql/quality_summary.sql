SELECT DATE '2026-10-15' AS run_date, severity, count(*) AS issue_count FROM quality_report GROUP BY severity
