WITH checked AS (
    SELECT file_year, file_month, passes, unnest([
        {check_name: 'null_or_nan', column_name: 'pickup_date', bad: pickup_date IS NULL},
        ('null_or_nan', 'pickup_year', pickup_year IS NULL),
        ('null_or_nan', 'pickup_month', pickup_month IS NULL),
        ('null_or_nan', 'passenger_count', passengers IS NULL),
        ('null_or_nan', 'trip_distance', coalesce(isnan(trip_distance), true)),
        ('null_or_nan', 'total_amount', coalesce(isnan(total_amount), true)),
        ('null_or_nan', 'trip_duration_minutes', trip_duration_minutes IS NULL),
        ('range', 'total_amount', total_amount < 0),
        ('range', 'trip_duration_minutes', trip_duration_minutes < 0),
        ('range', 'trip_distance', trip_distance <= 0)
    ], recursive := true)
    FROM raw_rows
),
counted AS (
    SELECT
        file_year, file_month, check_name, column_name, 'Silver' AS layer,
        count(*) FILTER (passes AND bad) AS bad_rows, count(*) FILTER (passes) AS total_rows
    FROM checked
    GROUP BY ALL
)
SELECT *, if(
    bool_or(check_name = 'null_or_nan' AND bad_rows > 0) OVER (PARTITION BY file_year, file_month),
    'WARNINGS', 'PASSED'
) AS status
FROM counted
