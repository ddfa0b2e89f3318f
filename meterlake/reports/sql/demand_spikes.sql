WITH days AS (
    SELECT pulocationid, pickup_date, count(*) AS total_trips FROM clean_trips GROUP BY ALL
)
SELECT this.*, coalesce(sum(earlier.total_trips), 0) / 4 AS usual_trips
FROM days AS this
LEFT JOIN days AS earlier ON earlier.pulocationid = this.pulocationid
    AND this.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)
WHERE this.pulocationid IS NOT NULL AND this.total_trips >= 5
    AND this.pickup_date >= (SELECT min(pickup_date) + 28 FROM days)
GROUP BY ALL
HAVING this.total_trips > 3 * usual_trips
