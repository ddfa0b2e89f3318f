SELECT pickup_date, count(*) AS total_trips, sum(finite_total) AS total_revenue
FROM (
    SELECT DISTINCT
        vendorid, pickup, dropoff, passenger_count, trip_distance, pulocationid, dolocationid,
        fare_amount, tip_amount, total_amount, pickup_date, finite_total
    FROM raw_rows
    WHERE passes AND pickup IS NOT NULL
)
GROUP BY ALL
