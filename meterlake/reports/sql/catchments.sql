WITH RECURSIVE flows AS (
    SELECT pickup_year, pickup_month, pulocationid, dolocationid, count(*) AS n
    FROM routed_trips
    WHERE pulocationid <> dolocationid
    GROUP BY ALL
),
main AS (
    SELECT
        pickup_year, pickup_month, pulocationid AS locationid,
        first(dolocationid ORDER BY n DESC, dolocationid) AS main_destination
    FROM flows
    GROUP BY ALL
),
links (pickup_year, pickup_month, locationid, neighbour) AS (
    SELECT * FROM main
    UNION
    SELECT pickup_year, pickup_month, main_destination, locationid FROM main
),
reach (pickup_year, pickup_month, locationid, reached_from) AS (
    SELECT DISTINCT
        pickup_year, pickup_month,
        unnest([pulocationid, dolocationid]), unnest([pulocationid, dolocationid])
    FROM flows
    UNION
    SELECT pickup_year, pickup_month, neighbour, reached_from
    FROM reach JOIN links USING (pickup_year, pickup_month, locationid)
)
SELECT
    pickup_year, pickup_month, locationid, main_destination,
    min(reached_from) AS catchment_id, count(*) AS catchment_zones
FROM reach LEFT JOIN main USING (pickup_year, pickup_month, locationid)
GROUP BY ALL
