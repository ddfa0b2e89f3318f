WITH records AS (
    SELECT
        * EXCLUDE (received_at, delivered_at), count(*) AS copies, min(received_at) AS received
    FROM trip_feed
    GROUP BY ALL
),
timed AS (
    SELECT
        *,
        coalesce(tpep_pickup_datetime > received, false) AS is_ahead,
        CAST(floor((epoch_us(received) - epoch_us(tpep_dropoff_datetime)) / 1e6) AS BIGINT) AS delay
    FROM records
),
vendors AS (
    SELECT
        vendorid,
        count(*) AS records,
        count(*) FILTER (copies > 1) AS resent_records,
        count(*) FILTER (is_ahead) AS clock_ahead_records,
        list_sort(list(delay) FILTER (NOT is_ahead AND delay IS NOT NULL)) AS delays
    FROM timed
    GROUP BY vendorid
)
SELECT
    * EXCLUDE (delays),
    delays[(50 * len(delays) + 99) // 100] AS p50_seconds,
    delays[(90 * len(delays) + 99) // 100] AS p90_seconds,
    delays[(99 * len(delays) + 99) // 100] AS p99_seconds
FROM vendors
