SELECT
    file_year, file_month,
    count(*) AS bronze_rows,
    count(*) FILTER (NOT passes) AS rejected_rows,
    count(*) FILTER (passes AND NOT in_file_month) AS stray_rows,
    count(*) FILTER (is_clean) AS silver_rows,
    count(DISTINCT pickup_dayofweek) FILTER (is_clean) AS daily_rows,
    count(DISTINCT (pickup_dayofweek, pickup_hour)) FILTER (is_clean) AS hourly_rows,
    coalesce(sum(total_amount) FILTER (is_clean), 0) AS total_revenue,
    any_value(quality_status) AS quality_status
FROM (SELECT *, passes AND in_file_month AS is_clean FROM raw_rows)
JOIN month_statuses USING (file_year, file_month)
GROUP BY ALL
