WITH reversals AS (
    SELECT vendorid, pickup, pulocationid, dolocationid, -total_amount AS total_amount,
        count(*) AS n
    FROM raw_rows
    WHERE isfinite(raw_rows.total_amount) AND raw_rows.total_amount < 0
    GROUP BY ALL
),
judged AS (
    SELECT pickup_year, pickup_month, finite_total, coalesce(n, 0) >= row_number() OVER (
        PARTITION BY t.vendorid, t.pickup, t.pulocationid, t.dolocationid, t.total_amount
    ) AS voided
    FROM clean_trips AS t
    LEFT JOIN reversals AS r ON t.pickup = r.pickup AND t.total_amount = r.total_amount
        AND t.vendorid IS NOT DISTINCT FROM r.vendorid
        AND t.pulocationid IS NOT DISTINCT FROM r.pulocationid
        AND t.dolocationid IS NOT DISTINCT FROM r.dolocationid
)
SELECT
    pickup_year, pickup_month,
    count(*) AS total_trips,
    count(*) FILTER (voided) AS voided_trips,
    sum(finite_total) AS gross_revenue,
    sum(if(voided, finite_total, 0)) AS voided_revenue,
    sum(if(voided, 0, finite_total)) AS net_revenue
FROM judged
GROUP BY ALL
