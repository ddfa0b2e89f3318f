SELECT
    * EXCLUDE (file_year, file_month),
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST(year(tpep_pickup_datetime) AS INT) AS pickup_year,
    CAST(month(tpep_pickup_datetime) AS INT) AS pickup_month,
    CAST(dayofweek(tpep_pickup_datetime) + 1 AS INT) AS pickup_dayofweek,
    CAST(hour(tpep_pickup_datetime) AS INT) AS pickup_hour,
    round(
        (epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000)
            / 60.0::DOUBLE,
        2
    ) AS trip_duration_minutes
FROM converted_text
WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0
