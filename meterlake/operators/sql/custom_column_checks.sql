WITH counted AS (
    SELECT count(*) AS total_rows, unnest([
        {
            layer: 'Bronze',
            column_name: 'tip_amount',
            bad_rows: count(*) FILTER (coalesce(isnan(tip_amount), true))
        },
        ('Bronze', 'pulocationid', count(*) - count(pulocationid)),
        ('Bronze', 'offline_flag', count(*) - count(offline_flag)),
        ('Bronze', 'tpep_dropoff_datetime', count(*) - count(tpep_dropoff_datetime)),
        ('Bronze', 'driver_rating', NULL),
        ('Gold', 'total_trips', NULL),
        ('Gold', 'total_revenue', NULL),
        ('Landing', 'pickup_date', NULL),
        ('Landing', 'pickup_year', NULL),
        ('Landing', 'pickup_month', NULL),
        ('Landing', 'passenger_count', count(*) FILTER (coalesce(isnan(passenger_count), true))),
        ('Landing', 'trip_distance', count(*) FILTER (coalesce(isnan(trip_distance), true))),
        ('Landing', 'total_amount', count(*) FILTER (coalesce(isnan(total_amount), true))),
        ('Landing', 'trip_duration_minutes', NULL)
    ], recursive := true)
    FROM raw_trips
)
SELECT
    layer, column_name, bad_rows IS NOT NULL AS present, bad_rows, total_rows,
    if(max(bad_rows) OVER (PARTITION BY layer) > 0, 'WARNINGS', 'PASSED') AS status
FROM counted
