WITH spans AS (
    SELECT pickup, dropoff FROM clean_trips
    WHERE dropoff > pickup AND dropoff <= pickup + INTERVAL 24 HOUR
),
events (instant, change) AS (
    SELECT pickup, 1 FROM spans
    UNION ALL
    SELECT dropoff, -1 FROM spans
    UNION ALL
    SELECT unnest(range(date_trunc('hour', min(pickup)), max(dropoff), INTERVAL 1 HOUR)), 0
    FROM spans
),
levels AS (
    SELECT instant, CAST(sum(sum(change)) OVER (ORDER BY instant) AS BIGINT) AS under_way
    FROM events
    GROUP BY instant
)
SELECT
    date_trunc('hour', instant) AS hour_start,
    max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
GROUP BY ALL
HAVING peak_trips > 0
