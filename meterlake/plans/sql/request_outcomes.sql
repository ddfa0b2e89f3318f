SELECT
    request_id, run_year, run_month,
    CASE
        WHEN run_year IS NULL OR run_month IS NULL OR run_month NOT BETWEEN 1 AND 12 THEN 'invalid'
        WHEN file_year IS NULL THEN 'no_file'
        WHEN row_number() OVER (
            PARTITION BY run_year, run_month ORDER BY requested_at, request_id
        ) = 1
            THEN 'first_run'
        ELSE 'rerun'
    END AS outcome,
    clean_rows AS total_trips, quality_status
FROM run_requests
LEFT JOIN month_statuses ON file_year = run_year AND file_month = run_month
