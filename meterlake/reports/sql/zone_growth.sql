WITH months AS (
    SELECT
        pickup_year, pickup_month, pulocationid, day(last_day(pickup_date)) AS days,
        count(*) AS total_trips, sum(finite_total) AS total_revenue
    FROM clean_trips
    GROUP BY ALL
)
SELECT
    this.* EXCLUDE (days),
    coalesce(earlier.total_trips, 0) AS previous_trips,
    (this.total_trips / this.days) / (earlier.total_trips / earlier.days) AS trips_ratio,
    (this.total_revenue / this.days) / nullif(earlier.total_revenue / earlier.days, 0)
        AS revenue_ratio
FROM months AS this
LEFT JOIN months AS earlier ON this.pulocationid IS NOT DISTINCT FROM earlier.pulocationid
    AND this.pickup_year * 12 + this.pickup_month
        = earlier.pickup_year * 12 + earlier.pickup_month + 1
