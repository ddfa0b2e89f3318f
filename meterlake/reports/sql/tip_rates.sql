SELECT
    pickup_year, pickup_month, payment_type,
    count(*) AS total_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_year, pickup_month) AS trip_share,
    count(*) FILTER (rated) AS rated_trips,
    count(*) FILTER (rated AND tip_amount > 0) AS tipped_trips,
    avg(tip_amount) FILTER (rated) AS avg_tip_amount,
    sum(tip_amount) FILTER (rated) / sum(fare_amount) FILTER (rated) AS tip_rate
FROM (
    SELECT *, isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0
        AS rated
    FROM clean_trips
)
GROUP BY pickup_year, pickup_month, payment_type
