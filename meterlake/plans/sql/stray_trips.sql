SELECT
    file_year, file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, pulocationid, dolocationid, fare_amount, tip_amount, total_amount,
    (file_year - pickup_year) * 12 + file_month - pickup_month AS months_late,
    CASE WHEN months_late > 0 THEN 'late' WHEN months_late < 0 THEN 'early' ELSE 'no_pickup' END
        AS reason
FROM typed_trips
WHERE NOT in_file_month
