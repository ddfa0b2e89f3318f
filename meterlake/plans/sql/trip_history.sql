WITH files AS (
    SELECT
        *,
        row_number() OVER by_revision AS place,
        lead(revision) OVER by_revision AS next_revision
    FROM (SELECT DISTINCT file_year, file_month, revision FROM published_rows)
    WINDOW by_revision AS (PARTITION BY file_year, file_month ORDER BY revision)
),
held AS (
    SELECT
        file_year, file_month, revision,
        struct_pack(
            vendorid := TRY_CAST(vendorid AS INT), tpep_pickup_datetime, tpep_dropoff_datetime,
            passenger_count := passengers, trip_distance,
            pulocationid := TRY_CAST(pulocationid AS INT),
            dolocationid := TRY_CAST(dolocationid AS INT),
            fare_amount, tip_amount, total_amount
        ) AS trip,
        count(*) AS copies
    FROM published_rows
    WHERE passes AND in_file_month
    GROUP BY ALL
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY trip, copies ORDER BY place) AS run
    FROM held JOIN files USING (file_year, file_month, revision)
)
SELECT
    unnest(trip), copies,
    min(revision) AS from_revision,
    arg_max_null(next_revision, revision) AS to_revision
FROM runs
GROUP BY trip, copies, run
