WITH per_zone AS (
    SELECT
        pickup_year, pickup_month, pickup_year * 12 + pickup_month AS number, pulocationid,
        count(*) AS trips, sum(finite_total) AS revenue
    FROM clean_trips
    GROUP BY ALL
),
per_month AS (SELECT number, sum(trips) AS trips, sum(revenue) AS revenue FROM per_zone GROUP BY 1),
repriced AS (
    SELECT
        now.pickup_year, now.pickup_month,
        any_value(overall.revenue) AS previous_revenue,
        sum(now.trips * overall.revenue / overall.trips) AS at_old_mean,
        sum(now.trips * coalesce(old.revenue / old.trips, overall.revenue / overall.trips))
            AS at_old_prices,
        sum(now.revenue) AS total_revenue
    FROM per_zone AS now
    JOIN per_month AS overall ON overall.number = now.number - 1
    LEFT JOIN per_zone AS old
        ON old.number = overall.number AND old.pulocationid IS NOT DISTINCT FROM now.pulocationid
    GROUP BY ALL
)
SELECT
    pickup_year, pickup_month, previous_revenue,
    at_old_mean - previous_revenue AS volume_effect,
    at_old_prices - at_old_mean AS mix_effect,
    total_revenue - at_old_prices AS price_effect,
    total_revenue
FROM repriced
