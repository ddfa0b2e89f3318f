WITH counted AS (
    SELECT
        file_year, file_month, vendorid,
        count(*) AS total_rows,
        count(*) FILTER (pickup IS NULL) AS missing_pickups,
        count(*) FILTER (dropoff IS NULL) AS missing_dropoffs,
        count(*) FILTER (coalesce(isnan(passenger_count), true)) AS missing_passengers,
        count(*) FILTER (coalesce(isnan(trip_distance), true)) AS missing_distances,
        count(*) FILTER (coalesce(isnan(fare_amount), true)) AS missing_fares,
        count(*) FILTER (coalesce(isnan(total_amount), true)) AS missing_totals,
        count(*) FILTER (total_amount < 0) AS negative_totals,
        count(*) FILTER (trip_distance <= 0) AS nonpositive_distances
    FROM raw_rows
    GROUP BY ALL
)
SELECT *, if(greatest(*COLUMNS('^missing_')) = 0, 'PASSED', 'WARNINGS') AS status FROM counted
