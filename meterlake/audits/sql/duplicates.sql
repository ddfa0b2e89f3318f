SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    pulocationid, dolocationid, fare_amount, tip_amount, total_amount,
    count(*) AS copies, count(DISTINCT file) AS file_count,
    min(file) AS first_file, max(file) AS last_file
FROM (SELECT *, printf('%04d-%02d', file_year, file_month) AS file FROM raw_trips)
GROUP BY ALL
HAVING copies > 1
