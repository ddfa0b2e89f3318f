WITH ranked AS (
    SELECT
        vendorid, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount,
        count(*) OVER route AS route_trips,
        row_number() OVER (route ORDER BY fare_amount) AS position
    FROM routed_trips
    WHERE isfinite(fare_amount) AND fare_amount > 0
    WINDOW route AS (PARTITION BY pulocationid, dolocationid)
)
SELECT
    * EXCLUDE (position),
    max(fare_amount) FILTER (position = (route_trips + 1) // 2)
        OVER (PARTITION BY pulocationid, dolocationid) AS median_fare
FROM ranked
QUALIFY route_trips >= 5 AND fare_amount > 2 * median_fare
