SELECT
    run_year, run_month,
    printf(
        'bronze/trips/year=%d/month=%02d/yellow_tripdata_%d-%02d.parquet',
        run_year, run_month, run_year, run_month
    ) AS bronze_key,
    count(*) AS requests,
    min(requested_at) AS first_requested_at
FROM run_requests
WHERE run_year BETWEEN 1000 AND 9999 AND run_month BETWEEN 1 AND 12
    AND bronze_key NOT IN (
        SELECT object_key FROM lake_objects WHERE listed_on = (
            SELECT max(listed_on) FROM lake_objects
        )
    )
GROUP BY ALL
