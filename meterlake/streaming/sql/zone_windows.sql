SELECT
    pulocationid, window_start, window_start + INTERVAL 60 MINUTE AS window_end,
    count(*) AS total_trips,
    CAST(sum(passengers) AS BIGINT) AS total_passengers,
    sum(finite_total) AS total_revenue
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, pickup) - to_minutes(unnest([0, 30])) AS window_start
    FROM clean_trips
    WHERE pulocationid IS NOT NULL
)
GROUP BY ALL
