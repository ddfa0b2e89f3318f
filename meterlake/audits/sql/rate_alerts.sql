WITH findings AS (
    SELECT file_year, file_month, unnest([
        ('null_or_nan', 'tpep_pickup_datetime', pickup IS NULL),
        ('null_or_nan', 'tpep_dropoff_datetime', dropoff IS NULL),
        ('null_or_nan', 'passenger_count', coalesce(isnan(passenger_count), true)),
        ('null_or_nan', 'trip_distance', coalesce(isnan(trip_distance), true)),
        ('null_or_nan', 'fare_amount', coalesce(isnan(fare_amount), true)),
        ('null_or_nan', 'total_amount', coalesce(isnan(total_amount), true)),
        ('range', 'total_amount', total_amount < 0),
        ('range', 'trip_distance', trip_distance <= 0)
    ]) AS finding
    FROM raw_rows
),
results AS (
    SELECT
        file_year, file_month, finding[1] AS check_name, finding[2] AS column_name,
        file_year * 12 + file_month AS file_number,
        count(*) FILTER (finding[3]) AS bad_rows, count(*) AS total_rows
    FROM findings
    GROUP BY ALL
),
compared AS (
    SELECT own.*, earlier.bad_rows AS bad_before, earlier.total_rows AS rows_before
    FROM results AS own LEFT JOIN results AS earlier
        ON (own.check_name, own.column_name) = (earlier.check_name, earlier.column_name)
        AND own.file_number - earlier.file_number BETWEEN 1 AND 3
    QUALIFY 1 = row_number() OVER (
        PARTITION BY own.file_number, own.check_name, own.column_name
        ORDER BY bad_before / rows_before DESC, rows_before DESC
    )
)
SELECT
    file_year, file_month, 'Bronze' AS layer, check_name, column_name, bad_rows,
    bad_rows / total_rows AS bad_rate,
    bad_before / rows_before AS worst_recent_rate,
    (bad_rate - worst_recent_rate)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / total_rows + 1 / rows_before)), 0) AS z_score,
    coalesce(bad_rate >= worst_recent_rate * 1.5 AND z_score >= 4, false) AS is_alert
FROM (SELECT *, (bad_rows + bad_before) / (total_rows + rows_before) AS pooled FROM compared)
