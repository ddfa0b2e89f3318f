WITH stored (table_name, partition_year, partition_month) AS (
    SELECT 'bronze_trips', file_year, file_month FROM raw_trips
    UNION ALL
    SELECT 'silver_trips', pickup_year, pickup_month FROM clean_trips
    UNION ALL
    SELECT 'gold_' || table_name, pickup_year, pickup_month FROM first_summaries
)
SELECT
    table_name, partition_year, partition_month,
    count(*) FILTER (
        partition_year * 100 + partition_month
            < (SELECT max(file_year * 100 + file_month) FROM raw_files)
    ) AS rows_before,
    count(*) AS rows_after
FROM stored
GROUP BY ALL
