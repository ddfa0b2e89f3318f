WITH judged AS (
    SELECT
        *,
        tpep_pickup_datetime AS pickup,
        (passenger_count > 0 AND trip_distance > 0 AND total_amount > 0) IS TRUE AS passes,
        passes AND (year(pickup) = file_year AND month(pickup) = file_month) IS TRUE AS is_clean,
        tpep_dropoff_datetime IS NULL OR isnan(trip_distance) OR isnan(total_amount) AS has_gap
    FROM converted_text
)
SELECT
    file_year, file_month,
    count(*) AS bronze_rows,
    count(*) FILTER (NOT passes) AS rejected_rows,
    count(*) FILTER (passes AND NOT is_clean) AS stray_rows,
    count(*) FILTER (is_clean) AS silver_rows,
    count(DISTINCT dayofweek(pickup)) FILTER (is_clean) AS daily_rows,
    count(DISTINCT (dayofweek(pickup), hour(pickup))) FILTER (is_clean) AS hourly_rows,
    coalesce(sum(total_amount) FILTER (is_clean), 0) AS total_revenue,
    if(bool_or(is_clean AND has_gap), 'WARNINGS', 'PASSED') AS quality_status
FROM judged
GROUP BY ALL
