SELECT
    file_year, file_month, column_name,
    count(*) FILTER (raw IS NULL) AS null_rows,
    count(*) FILTER (NOT isfinite(raw)) AS nonfinite_rows,
    count(usable) AS finite_rows,
    count(DISTINCT usable) AS distinct_values,
    min(usable) AS min_value, max(usable) AS max_value,
    avg(usable) AS mean_value, stddev_samp(usable) AS stddev_value
FROM (
    SELECT *, if(isfinite(raw), raw, NULL) AS usable
    FROM raw_trips UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (
            passenger_count, trip_distance, fare_amount, tip_amount, total_amount
        )
    )
)
GROUP BY ALL
