WITH counted AS (
    SELECT
        file_year, file_month,
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
        trip_distance, pulocationid, dolocationid, fare_amount, tip_amount, total_amount,
        count(*) FILTER (NOT is_reissue) AS old_copies,
        count(*) FILTER (is_reissue AND revision = newest) AS new_copies
    FROM published_rows
    JOIN (SELECT file_year, file_month, max(revision) AS newest FROM reissued_trips GROUP BY ALL)
        USING (file_year, file_month)
    GROUP BY ALL
)
SELECT *, CASE 0 WHEN old_copies THEN 'added' WHEN new_copies THEN 'removed' ELSE 'recounted' END
    AS change_kind
FROM counted
WHERE old_copies <> new_copies
