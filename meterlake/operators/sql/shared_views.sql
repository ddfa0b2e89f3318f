-- The views that every statement may use. Those it doesn't use are never evaluated.
WITH text_cells AS (
    SELECT *, trim(cell, ' ') AS trimmed
    FROM (
        SELECT row_number() OVER () AS row_id, * EXCLUDE (meter_note) FROM text_trips
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
        pulocationid, dolocationid, fare_amount, tip_amount, total_amount
    ))
),
parsed_cells AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            trimmed, 'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
        )
            THEN TRY_CAST(trimmed AS DOUBLE) END AS as_number,
        CASE WHEN trimmed NOT LIKE '0000%' AND regexp_full_match(
                trimmed, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN TRY_CAST(trimmed AS TIMESTAMP) END AS as_time
    FROM text_cells
),
converted_text AS (
    SELECT
        file_year, file_month,
        TRY_CAST(trunc(any_value(as_number) FILTER (column_name = 'vendorid')) AS INT) AS vendorid,
        any_value(as_time) FILTER (column_name = 'tpep_pickup_datetime') AS tpep_pickup_datetime,
        any_value(as_time) FILTER (column_name = 'tpep_dropoff_datetime') AS tpep_dropoff_datetime,
        TRY_CAST(trunc(any_value(as_number) FILTER (column_name = 'passenger_count')) AS INT)
            AS passenger_count,
        any_value(as_number) FILTER (column_name = 'trip_distance') AS trip_distance,
        TRY_CAST(trunc(any_value(as_number) FILTER (column_name = 'pulocationid')) AS INT)
            AS pulocationid,
        TRY_CAST(trunc(any_value(as_number) FILTER (column_name = 'dolocationid')) AS INT)
            AS dolocationid,
        any_value(as_number) FILTER (column_name = 'fare_amount') AS fare_amount,
        any_value(as_number) FILTER (column_name = 'tip_amount') AS tip_amount,
        any_value(as_number) FILTER (column_name = 'total_amount') AS total_amount
    FROM parsed_cells
    GROUP BY row_id, file_year, file_month
),
published_rows AS NOT MATERIALIZED (
    SELECT
        *,
        -- DuckDB drops the upper bound where a file's statistics, which leave NaN out, imply it.
        coalesce(
            passenger_count >= 1 AND passenger_count < 2147483648 AND NOT isnan(passenger_count),
            false
        ) AS has_passengers,
        coalesce(trip_distance > 0 OR isnan(trip_distance), false) AS has_distance,
        coalesce(total_amount > 0 OR isnan(total_amount), false) AS has_total,
        has_passengers AND has_distance AND has_total AS passes,
        tpep_pickup_datetime AS pickup,
        tpep_dropoff_datetime AS dropoff,
        CAST(pickup AS DATE) AS pickup_date,
        CAST(year(pickup) AS INT) AS pickup_year,
        CAST(month(pickup) AS INT) AS pickup_month,
        CAST(dayofweek(pickup) + 1 AS INT) AS pickup_dayofweek,
        CAST(hour(pickup) AS INT) AS pickup_hour,
        coalesce(pickup_year = file_year AND pickup_month = file_month, false) AS in_file_month,
        epoch_us(dropoff) // 1000000 - epoch_us(pickup) // 1000000 AS trip_seconds,
        round(trip_seconds / 60.0::DOUBLE, 2) AS trip_duration_minutes,
        TRY_CAST(trunc(passenger_count) AS INT) AS passengers,
        CASE WHEN isfinite(total_amount) THEN total_amount ELSE 0 END AS finite_total
    FROM (
        SELECT *, 1 AS revision, false AS is_reissue FROM raw_trips
        UNION ALL BY NAME
        SELECT *, true AS is_reissue FROM reissued_trips
    )
),
raw_rows AS NOT MATERIALIZED (SELECT * FROM published_rows WHERE NOT is_reissue),
raw_files AS (SELECT DISTINCT file_year, file_month FROM raw_trips),
current_rows AS (
    SELECT * FROM published_rows
    QUALIFY revision = max(revision) OVER (PARTITION BY file_year, file_month)
),
clean_trips AS NOT MATERIALIZED (SELECT * FROM raw_rows WHERE passes AND in_file_month),
current_trips AS (SELECT * FROM current_rows WHERE passes AND in_file_month),
routed_trips AS NOT MATERIALIZED (
    SELECT * FROM clean_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
),
typed_trips AS (
    SELECT
        file_year, file_month, in_file_month,
        TRY_CAST(vendorid AS INT) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
        passengers AS passenger_count, trip_distance,
        TRY_CAST(pulocationid AS INT) AS pulocationid,
        TRY_CAST(dolocationid AS INT) AS dolocationid,
        fare_amount, tip_amount, total_amount,
        pickup_date, pickup_year, pickup_month, pickup_dayofweek, pickup_hour, trip_duration_minutes
    FROM raw_rows
    WHERE passes
),
feed_rows AS NOT MATERIALIZED (
    SELECT
        *,
        passenger_count >= 1 AND passenger_count < 2147483648 AND NOT isnan(passenger_count)
            AND (trip_distance > 0 OR isnan(trip_distance))
            AND (total_amount > 0 OR isnan(total_amount)) AS passes,
        tpep_pickup_datetime AS pickup,
        CASE WHEN isfinite(total_amount) THEN total_amount ELSE 0 END AS finite_total
    FROM trip_feed
),
feed_trips AS (SELECT * FROM feed_rows WHERE passes AND pickup <= received_at),
month_statuses AS (
    SELECT
        file_year, file_month,
        count(pickup) AS clean_rows,
        CASE WHEN bool_or(
            passes AND (dropoff IS NULL OR isnan(trip_distance) OR isnan(total_amount))
        )
            THEN 'WARNINGS' ELSE 'PASSED' END AS quality_status
    FROM raw_files LEFT JOIN clean_trips USING (file_year, file_month)
    GROUP BY ALL
),
-- Both summary tables, once for the first publications and once for the current files.
summary_editions AS (
    SELECT
        edition,
        if(grouping(pickup_hour) = 1, 'daily_summary', 'hourly_demand') AS table_name,
        pickup_year, pickup_month, pickup_dayofweek, pickup_hour,
        count(*) AS total_trips,
        sum(total_amount) AS total_revenue,
        avg(trip_duration_minutes) AS avg_trip_duration_min,
        if(grouping(pickup_hour) = 1, avg(tip_amount), NULL) AS avg_tip_amount,
        if(grouping(pickup_hour) = 1, avg(passengers), NULL) AS avg_passengers
    FROM (
        SELECT 'first' AS edition, * FROM clean_trips
        UNION ALL
        SELECT 'current', * FROM current_trips
    )
    GROUP BY edition, pickup_year, pickup_month, pickup_dayofweek, ROLLUP (pickup_hour)
),
first_summaries AS (SELECT * EXCLUDE (edition) FROM summary_editions WHERE edition = 'first'),
current_summaries AS (SELECT * EXCLUDE (edition) FROM summary_editions WHERE edition = 'current'),
listed_files AS (
    SELECT DISTINCT
        object_key, size_bytes, modified_at, file_columns,
        listed_on = (SELECT max(listed_on) FROM lake_objects) AS is_live,
        segments[:-4] AS table_segments,
        array_to_string(table_segments, '/') AS table_path,
        TRY_CAST(split_part(segments[-3], '=', 2) AS INT) AS partition_year,
        TRY_CAST(split_part(segments[-2], '=', 2) AS INT) AS partition_month
    FROM (SELECT *, string_split(object_key, '/') AS segments FROM lake_objects)
    WHERE len(segments) >= 5
        AND segments[1] IN ('bronze', 'silver', 'gold')
        AND len(list_filter(segments, lambda segment: segment[1] IN ('_', '.'))) = 0
        AND regexp_full_match(
            segments[-3], '(pickup_)?year=([0-9]{1,4}|__HIVE_DEFAULT_PARTITION__)'
        )
        AND regexp_full_match(
            segments[-2], '(pickup_)?month=([0-9]{1,4}|__HIVE_DEFAULT_PARTITION__)'
        )
        AND starts_with(segments[-3], 'pickup_') = starts_with(segments[-2], 'pickup_')
        AND ends_with(segments[-1], '.parquet')
)
