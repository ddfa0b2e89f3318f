WITH counted AS (
    SELECT count(*) AS total_rows, unnest([
        {
            check_name: 'null_or_nan', column_name: 'pickup_date',
            bad_rows: count(*) - count(pickup_date)
        },
        ('null_or_nan', 'pickup_year', count(*) - count(pickup_year)),
        ('null_or_nan', 'pickup_month', count(*) - count(pickup_month)),
        ('null_or_nan', 'passenger_count', count(*) - count(passengers)),
        ('null_or_nan', 'trip_distance', count(*) FILTER (isnan(trip_distance))),
        ('null_or_nan', 'total_amount', count(*) FILTER (isnan(total_amount))),
        ('null_or_nan', 'trip_duration_minutes', count(*) - count(trip_duration_minutes)),
        ('range', 'total_amount', count(*) FILTER (total_amount < 0)),
        ('range', 'trip_duration_minutes', count(*) FILTER (trip_duration_minutes < 0)),
        ('range', 'trip_distance', count(*) FILTER (trip_distance <= 0))
    ], recursive := true)
    FROM clean_trips
    WHERE pickup_year = 2024 AND pickup_month = 2
)
SELECT
    'Silver' AS layer, check_name, column_name, bad_rows, total_rows,
    if(bool_or(check_name = 'null_or_nan' AND bad_rows > 0) OVER (), 'WARNINGS', 'PASSED') AS status
FROM counted
