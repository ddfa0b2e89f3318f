WITH stores (store, pickup_year, pickup_month, trips, revenue) AS (
    SELECT 'silver', pickup_year, pickup_month, 1, total_amount FROM current_trips
    UNION ALL
    SELECT table_name, pickup_year, pickup_month, total_trips, total_revenue FROM first_summaries
),
figures AS (
    SELECT
        pickup_year, pickup_month,
        CAST(sum(if(store = 'silver', trips, 0)) AS BIGINT) AS silver_trips,
        CAST(sum(if(store = 'daily_summary', trips, 0)) AS BIGINT) AS daily_trips,
        CAST(sum(if(store = 'hourly_demand', trips, 0)) AS BIGINT) AS hourly_trips,
        sum(if(store = 'silver', revenue, 0)) AS silver_revenue,
        sum(if(store = 'daily_summary', revenue, 0)) AS daily_revenue,
        sum(if(store = 'hourly_demand', revenue, 0)) AS hourly_revenue
    FROM stores
    GROUP BY ALL
)
SELECT *, silver_trips = daily_trips AND silver_trips = hourly_trips AND if(
    isfinite(silver_revenue),
    greatest(abs(daily_revenue - silver_revenue), abs(hourly_revenue - silver_revenue))
        <= silver_revenue * 1e-9,
    daily_revenue = silver_revenue AND hourly_revenue = silver_revenue
) AS in_step
FROM figures
