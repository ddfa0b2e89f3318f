WITH marks AS (
    SELECT
        delivered_at, max(max(pickup)) OVER (ORDER BY delivered_at) - INTERVAL 2 HOUR AS watermark
    FROM feed_trips
    WHERE pulocationid IS NOT NULL
    GROUP BY delivered_at
),
memberships AS (
    SELECT
        *,
        time_bucket(INTERVAL 30 MINUTE, pickup) - to_minutes(earlier) AS window_start,
        window_start + INTERVAL 1 HOUR AS window_end
    FROM feed_trips, (VALUES (0), (30)) AS slides (earlier)
    WHERE pulocationid IS NOT NULL
),
judged AS (
    SELECT *, (SELECT min(delivered_at) FROM marks WHERE watermark >= window_end) AS closed_at
    FROM memberships
)
SELECT
    pulocationid, window_start, window_end, closed_at,
    count(*) FILTER (closed_at IS NULL OR delivered_at <= closed_at) AS total_trips,
    sum(if(delivered_at > closed_at, 0, finite_total)) AS total_revenue,
    count(*) FILTER (delivered_at > closed_at) AS late_trips
FROM judged
GROUP BY ALL
