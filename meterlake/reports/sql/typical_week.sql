WITH clock_hours AS (
    SELECT
        pickup_year, pickup_month,
        unnest(range(start, start + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS hour_start
    FROM (
        SELECT DISTINCT pickup_year, pickup_month, date_trunc('month', pickup) AS start
        FROM clean_trips
    )
),
counted AS (
    SELECT pickup_year, pickup_month, hour_start, coalesce(n, 0) AS n,
        dayname(hour_start) AS weekday
    FROM clock_hours
    LEFT JOIN (
        SELECT date_trunc('hour', pickup) AS hour_start, count(*) AS n FROM clean_trips GROUP BY ALL
    )
        USING (hour_start)
)
SELECT
    pickup_year, pickup_month, CAST(hour(hour_start) AS INT) AS pickup_hour,
    avg(n) FILTER (weekday = 'Sunday') AS sunday_trips,
    avg(n) FILTER (weekday = 'Monday') AS monday_trips,
    avg(n) FILTER (weekday = 'Tuesday') AS tuesday_trips,
    avg(n) FILTER (weekday = 'Wednesday') AS wednesday_trips,
    avg(n) FILTER (weekday = 'Thursday') AS thursday_trips,
    avg(n) FILTER (weekday = 'Friday') AS friday_trips,
    avg(n) FILTER (weekday = 'Saturday') AS saturday_trips
FROM counted
GROUP BY ALL
