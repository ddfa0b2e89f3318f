SELECT
    pickup_year, pickup_month, pickup_dayofweek, revision,
    count(*) AS total_trips,
    sum(total_amount) AS total_revenue,
    avg(trip_duration_minutes) AS avg_trip_duration_min,
    avg(tip_amount) AS avg_tip_amount,
    avg(passengers) AS avg_passengers
FROM current_trips
GROUP BY ALL
