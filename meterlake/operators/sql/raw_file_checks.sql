WITH checked AS (
    SELECT file_year, file_month, unnest([
        {check_name: 'null_or_nan', column_name: 'tpep_pickup_datetime', bad: pickup IS NULL},
        ('null_or_nan', 'tpep_dropoff_datetime', dropoff IS NULL),
        ('null_or_nan', 'passenger_count', coalesce(isnan(passenger_count), true)),
        ('null_or_nan', 'trip_distance', coalesce(isnan(trip_distance), true)),
        ('null_or_nan', 'fare_amount', coalesce(isnan(fare_amount), true)),
        ('null_or_nan', 'total_amount', coalesce(isnan(total_amount), true)),
        ('range', 'total_amount', total_amount < 0),
        ('range', 'trip_distance', trip_distance <= 0)
    ], recursive := true)
    FROM raw_rows
),
counted AS (
    SELECT
        file_year, file_month, check_name, column_name, 'Bronze' AS layer,
        count(*) FILTER (bad) AS bad_rows, count(*) AS total_rows
    FROM checked
    GROUP BY ALL
)
SELECT *, if(
    bool_or(check_name = 'null_or_nan' AND bad_rows > 0) OVER (PARTITION BY file_year, file_month),
    'WARNINGS', 'PASSED'
) AS status
FROM counted
