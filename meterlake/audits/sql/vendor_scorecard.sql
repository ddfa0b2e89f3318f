SELECT
    file_year, file_month, vendorid,
    count(*) AS total_rows,
    count(*) FILTER (passes) AS passed_rows,
    avg(CAST(passes AS INT)) AS pass_rate,
    count(*) FILTER (NOT has_passengers) AS bad_passenger_rows,
    count(*) FILTER (NOT has_distance) AS bad_distance_rows,
    count(*) FILTER (NOT has_total) AS bad_total_rows,
    count(*) FILTER (NOT in_file_month) AS off_month_rows,
    count(*) FILTER (dropoff < pickup) AS backward_rows,
    count(*) FILTER (
        isfinite(total_amount) AND isfinite(charges) AND abs(total_amount - charges) > 0.005
    )
        AS mismatch_rows
FROM (
    SELECT *, coalesce(fare_amount, 0) + coalesce(extra_amount, 0) + coalesce(tax_amount, 0)
        + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(congestion_fee, 0)
        + coalesce(airport_fee, 0) AS charges
    FROM raw_rows
)
GROUP BY ALL
