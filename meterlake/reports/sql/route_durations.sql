SELECT
    pulocationid, dolocationid,
    len(ascending) AS total_trips,
    ascending[(50 * total_trips + 99) // 100] AS p50_seconds,
    ascending[(90 * total_trips + 99) // 100] AS p90_seconds,
    ascending[(99 * total_trips + 99) // 100] AS p99_seconds
FROM (
    SELECT pulocationid, dolocationid, list_sort(list(trip_seconds)) AS ascending
    FROM routed_trips
    WHERE trip_seconds > 0
    GROUP BY ALL
)
