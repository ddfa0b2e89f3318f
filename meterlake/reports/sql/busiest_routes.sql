SELECT
    pickup_year, pickup_month,
    CAST(row_number() OVER (
        PARTITION BY pickup_year, pickup_month ORDER BY count(*) DESC, pulocationid, dolocationid
    ) AS INT) AS route_rank,
    pulocationid, dolocationid,
    any_value(origin.zone_name) AS pickup_zone, any_value(destination.zone_name) AS dropoff_zone,
    count(*) AS total_trips,
    sum(finite_total) AS total_revenue,
    avg(trip_duration_minutes) AS avg_trip_duration_min
FROM routed_trips
LEFT JOIN zones AS origin ON origin.locationid = pulocationid
LEFT JOIN zones AS destination ON destination.locationid = dolocationid
GROUP BY pickup_year, pickup_month, pulocationid, dolocationid
QUALIFY route_rank <= 20
