-- How many issues of each severity this run found.
SELECT
    (SELECT as_of FROM this_run) AS run_date,
    severity,
    count(*) AS issue_count
FROM gold_validation_report
GROUP BY severity
