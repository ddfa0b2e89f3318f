SELECT
    pickup_year, pickup_month, locationid,
    count(*) FILTER (trip_end = 'pulocationid') AS pickups,
    count(*) FILTER (trip_end = 'dolocationid') AS dropoffs
FROM clean_trips UNPIVOT (locationid FOR trip_end IN (pulocationid, dolocationid))
WHERE locationid NOT IN (SELECT locationid FROM zones)
GROUP BY ALL
