SELECT
    pickup_year, pickup_month, pulocationid, zone_name, district,
    count(*) AS total_trips,
    sum(finite_total) AS total_revenue,
    avg(trip_duration_minutes) AS avg_trip_duration_min,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_year, pickup_month, district)
        AS district_share
FROM clean_trips LEFT JOIN zones ON locationid = pulocationid
GROUP BY pickup_year, pickup_month, pulocationid, zone_name, district
