SELECT
    CASE grouping(pickup_year, pickup_month, pickup_dayofweek, pickup_hour)
        WHEN 0 THEN 'hour' WHEN 1 THEN 'weekday' WHEN 3 THEN 'month' WHEN 7 THEN 'year' ELSE 'total'
    END AS grain,
    pickup_year, pickup_month, pickup_dayofweek, pickup_hour,
    count(*) AS total_trips,
    sum(total_amount) FILTER (isfinite(total_amount)) AS total_revenue,
    avg(trip_duration_minutes) AS avg_trip_duration_min,
    avg(tip_amount) FILTER (isfinite(tip_amount)) AS avg_tip_amount,
    avg(passengers) AS avg_passengers
FROM clean_trips
GROUP BY ROLLUP (pickup_year, pickup_month, pickup_dayofweek, pickup_hour)
HAVING total_trips > 0
