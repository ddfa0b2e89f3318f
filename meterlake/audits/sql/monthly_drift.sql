WITH binned AS (
    SELECT pickup_year, pickup_month, measure, greatest(0, least(20, floor(value / width))) AS bin
    FROM clean_trips
    UNPIVOT (value FOR measure IN (trip_distance, total_amount, trip_duration_minutes))
    JOIN (VALUES ('trip_distance', 1), ('total_amount', 5), ('trip_duration_minutes', 3))
        AS widths (measure, width) USING (measure)
    WHERE isfinite(value)
),
all_bins AS (
    SELECT *, unnest(range(21)) AS bin
    FROM (SELECT pickup_year, pickup_month, measure, count(*) AS n FROM binned GROUP BY ALL)
),
shares AS (
    SELECT
        pickup_year, pickup_month, measure, all_bins.bin, n,
        (count(binned.bin) + 1) / (n + 21) AS share
    FROM all_bins LEFT JOIN binned USING (pickup_year, pickup_month, measure, bin)
    GROUP BY pickup_year, pickup_month, measure, all_bins.bin, n
)
SELECT
    p.pickup_year, p.pickup_month, p.measure, p.n AS value_count, q.n AS previous_count,
    sum((p.share - q.share) * ln(p.share / q.share)) AS drift
FROM shares AS p
JOIN shares AS q ON p.measure = q.measure AND p.bin = q.bin
    AND p.pickup_year * 12 + p.pickup_month = q.pickup_year * 12 + q.pickup_month + 1
GROUP BY ALL
