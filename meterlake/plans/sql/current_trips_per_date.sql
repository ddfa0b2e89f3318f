SELECT
    pickup_date, revision,
    count(*) AS total_trips,
    CAST(sum(passengers) AS BIGINT) AS total_passengers,
    sum(total_amount) AS total_revenue
FROM current_trips
GROUP BY ALL
