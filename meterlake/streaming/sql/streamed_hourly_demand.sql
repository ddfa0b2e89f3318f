SELECT
    pickup_year, pickup_month, pickup_dayofweek, pickup_hour,
    count(*) AS total_trips,
    sum(total_amount) AS total_revenue,
    avg(trip_duration_minutes) AS avg_trip_duration_min
FROM clean_trips
GROUP BY ALL
