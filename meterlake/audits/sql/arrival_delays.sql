WITH first_arrivals AS (
    SELECT
        pickup_year, pickup_month,
        greatest(min(file_year * 12 + file_month) - (pickup_year * 12 + pickup_month), 0)
            AS months_late
    FROM raw_rows SEMI JOIN clean_trips USING (pickup_year, pickup_month)
    WHERE passes
    GROUP BY
        pickup_year, pickup_month, vendorid, pickup, dropoff, passenger_count, trip_distance,
        pulocationid, dolocationid, fare_amount, tip_amount, total_amount
)
SELECT
    pickup_year, pickup_month, months_late,
    count(*) AS new_trips,
    CAST(sum(count(*)) OVER (one_month ORDER BY months_late) AS BIGINT) AS known_trips,
    known_trips / sum(count(*)) OVER one_month AS known_share
FROM first_arrivals
GROUP BY pickup_year, pickup_month, months_late
WINDOW one_month AS (PARTITION BY pickup_year, pickup_month)
