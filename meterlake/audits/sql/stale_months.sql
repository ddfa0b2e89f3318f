WITH months AS (
    SELECT
        table_segments[2] AS data_set, partition_year, partition_month,
        max(modified_at) FILTER (table_segments[1] = 'bronze') AS bronze_at,
        max(modified_at) FILTER (table_segments[1] = 'silver') AS silver_at,
        max(modified_at) FILTER (table_segments[3] = 'daily_summary') AS daily_at,
        max(modified_at) FILTER (table_segments[3] = 'hourly_demand') AS hourly_at
    FROM listed_files
    WHERE is_live AND partition_year IS NOT NULL AND partition_month IS NOT NULL
        AND regexp_full_match(
            table_path, '(bronze|silver)/[^/]*|gold/[^/]*/(daily_summary|hourly_demand)'
        )
    GROUP BY ALL
)
SELECT *, CASE
    WHEN bronze_at IS NULL THEN 'bronze'
    WHEN silver_at IS NULL OR silver_at < bronze_at THEN 'silver'
    WHEN daily_at IS NULL OR hourly_at IS NULL OR least(daily_at, hourly_at) < silver_at THEN 'gold'
    ELSE 'none'
END AS rerun_from
FROM months
