SELECT
    file_year, file_month, rule_name,
    count(*) FILTER (NOT holds) AS bad_rows, count(*) AS total_rows
FROM (
    SELECT
        file_year, file_month,
        dropoff > pickup AS dropoff_after_pickup,
        dropoff <= pickup + INTERVAL 24 HOURS AS ends_within_a_day,
        passenger_count = trunc(passenger_count) AS whole_passengers,
        abs(fare_amount) <= abs(total_amount) AS fare_within_total,
        payment_type <> 2 OR tip_amount = 0 AS no_tip_on_cash,
        offline_flag IN ('Y', 'N') AS flag_is_y_or_n
    FROM raw_rows
) UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE (file_year, file_month))))
GROUP BY ALL
