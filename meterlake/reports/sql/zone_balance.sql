SELECT
    locationid,
    CAST(dayofweek(moment) + 1 AS INT) AS day_of_week,
    CAST(hour(moment) AS INT) AS hour_of_day,
    count(*) FILTER (change = -1) AS departures,
    count(*) FILTER (change = 1) AS arrivals,
    CAST(sum(change) AS BIGINT) AS net_arrivals
FROM (
    SELECT
        unnest([pulocationid, dolocationid]) AS locationid,
        unnest([pickup, dropoff]) AS moment,
        unnest([-1, 1]) AS change
    FROM routed_trips
    WHERE dropoff IS NOT NULL
)
GROUP BY ALL
