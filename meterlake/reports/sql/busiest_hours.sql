SELECT
    pickup_year, pickup_month, pickup_dayofweek,
    CAST(row_number() OVER (weekday ORDER BY count(*) DESC, pickup_hour) AS INT) AS peak_rank,
    pickup_hour,
    count(*) AS total_trips,
    count(*) / sum(count(*)) OVER weekday AS trip_share
FROM clean_trips
GROUP BY pickup_year, pickup_month, pickup_dayofweek, pickup_hour
WINDOW weekday AS (PARTITION BY pickup_year, pickup_month, pickup_dayofweek)
QUALIFY peak_rank <= 3
