SELECT
    file_year, file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, pulocationid, dolocationid, fare_amount, tip_amount, total_amount,
    NOT has_passengers AS bad_passengers,
    NOT has_distance AS bad_distance,
    NOT has_total AS bad_total
FROM raw_rows
WHERE NOT passes
