WITH days AS (
    SELECT vendorid, pickup_date, count(*) AS trips, avg(count(*)) OVER by_vendor AS usual_trips
    FROM clean_trips
    WHERE vendorid IS NOT NULL
    GROUP BY vendorid, pickup_date
    WINDOW by_vendor AS (PARTITION BY vendorid)
),
demand AS (SELECT pickup_date, sum(trips) / sum(usual_trips) AS level FROM days GROUP BY ALL),
calendar AS (
    SELECT
        vendorid, usual_trips,
        CAST(unnest(range(min(pickup_date), max(pickup_date), INTERVAL 1 DAY)) AS DATE) AS silent
    FROM days
    GROUP BY vendorid, usual_trips
)
SELECT
    vendorid, silent AS pickup_date, usual_trips, level AS demand_level,
    usual_trips * coalesce(level, 1) AS missing_trips
FROM calendar LEFT JOIN demand ON silent = pickup_date
WHERE (vendorid, silent) NOT IN (SELECT (vendorid, pickup_date) FROM days)
