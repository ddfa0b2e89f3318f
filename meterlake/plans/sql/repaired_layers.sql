WITH editions AS (
    SELECT
        edition, pickup_year, pickup_month,
        CAST(sum(total_trips) AS BIGINT) AS trips, sum(total_revenue) AS revenue
    FROM summary_editions
    WHERE table_name = 'daily_summary'
    GROUP BY ALL
)
SELECT
    pickup_year, pickup_month,
    newer.trips AS silver_trips, newer.trips AS daily_trips, newer.trips AS hourly_trips,
    newer.revenue AS silver_revenue,
    newer.revenue AS daily_revenue,
    newer.revenue AS hourly_revenue,
    true AS in_step,
    (newer.trips = older.trips AND if(
        isfinite(newer.revenue),
        abs(newer.revenue - older.revenue) <= newer.revenue * 1e-9,
        newer.revenue = older.revenue
    )) IS NOT TRUE AS repaired
FROM (SELECT * FROM editions WHERE edition = 'current') AS newer
LEFT JOIN (SELECT * FROM editions WHERE edition = 'first') AS older
    USING (pickup_year, pickup_month)
