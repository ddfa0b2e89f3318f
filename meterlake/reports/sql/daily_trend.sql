WITH dates AS (
    SELECT CAST(unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY)) AS DATE)
        AS pickup_date
    FROM clean_trips
),
days AS (
    SELECT pickup_date, count(pickup) AS total_trips,
        coalesce(sum(finite_total), 0) AS total_revenue
    FROM dates LEFT JOIN clean_trips USING (pickup_date)
    GROUP BY ALL
)
SELECT
    *,
    avg(total_trips) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS avg_trips_7d,
    sum(total_revenue) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date)
        AS month_to_date_revenue
FROM days
