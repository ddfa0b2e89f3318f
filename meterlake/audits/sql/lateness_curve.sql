WITH trips AS (SELECT * FROM feed_trips WHERE pulocationid IS NOT NULL),
judged AS (
    SELECT
        time_bucket(INTERVAL 30 MINUTE, pickup) + INTERVAL 30 MINUTE AS first_end,
        (SELECT max(pickup) FROM trips WHERE delivered_at < trip.delivered_at) AS known,
        unnest([0, 1, 2, 6, 24, 72, 168, 336, 720]) AS lateness_hours
    FROM trips AS trip
)
SELECT
    lateness_hours,
    count(*) FILTER (first_end <= known - to_hours(lateness_hours)) AS late_trips,
    late_trips / count(*) AS late_share
FROM judged
GROUP BY lateness_hours
