WITH files AS (
    SELECT *, (file_year, file_month) = max((file_year, file_month)) OVER () AS is_latest
    FROM raw_files
),
stages AS (
    SELECT
        stage,
        (
            SELECT coalesce(max(file_year * 12 + file_month), 0) FROM files
            WHERE stage = 'after' OR NOT is_latest
        ) AS loaded_until
    FROM (VALUES ('before'), ('after')) AS named (stage)
),
served AS (
    SELECT stage, false AS provisional, pickup, total_amount
    FROM stages JOIN clean_trips ON file_year * 12 + file_month <= loaded_until
    UNION ALL
    SELECT stage, true, pickup, total_amount
    FROM stages JOIN feed_trips ON year(pickup) * 12 + month(pickup) > loaded_until
    WHERE stage = 'after' OR delivered_at < (SELECT max(delivered_at) FROM trip_feed)
)
SELECT
    stage,
    CAST(year(pickup) AS INT) AS pickup_year,
    CAST(month(pickup) AS INT) AS pickup_month,
    CAST(dayofweek(pickup) + 1 AS INT) AS pickup_dayofweek,
    CAST(hour(pickup) AS INT) AS pickup_hour,
    provisional,
    count(*) AS total_trips,
    sum(total_amount) AS total_revenue
FROM served
GROUP BY ALL
