-- The facts as read through their dimensions, without the keys.
SELECT
    tpep_pickup_datetime, pickup_date, pickup_dayofweek, vendorid, payment_type,
    pulocationid, pickups.district AS pickup_district,
    dolocationid, dropoffs.district AS dropoff_district,
    total_amount
FROM clean_trips
LEFT JOIN zones AS pickups ON pickups.locationid = pulocationid
LEFT JOIN zones AS dropoffs ON dropoffs.locationid = dolocationid
