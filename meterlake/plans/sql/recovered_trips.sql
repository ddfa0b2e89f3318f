WITH levelled AS (
    SELECT
        *,
        if(depth >= 1, pulocationid, 0) AS zone,
        if(depth >= 2, dolocationid, 0) AS destination
    FROM (SELECT *, row_number() OVER () AS row_id FROM raw_rows WHERE in_file_month AND has_total),
        (VALUES ('month', 0), ('zone', 1), ('route', 2)) AS levels (donor_level, depth)
),
donors AS (
    SELECT
        file_year, file_month, donor_level, zone, destination,
        list_sort(list(passengers))[(count(*) + 1) // 2] AS usual_passengers,
        list_sort(list(trip_distance))[(count(*) + 1) // 2] AS usual_distance
    FROM levelled
    WHERE passes AND isfinite(trip_distance)
    GROUP BY file_year, file_month, donor_level, zone, destination
)
SELECT
    file_year, file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
    if(has_passengers, passengers, usual_passengers) AS passenger_count,
    if(has_distance, trip_distance, usual_distance) AS trip_distance,
    pulocationid, dolocationid, fare_amount, tip_amount, total_amount,
    NOT has_passengers AS passengers_filled,
    NOT has_distance AS distance_filled,
    donor_level
FROM levelled JOIN donors USING (file_year, file_month, donor_level, zone, destination)
WHERE NOT passes
QUALIFY depth = max(depth) OVER (PARTITION BY row_id)
