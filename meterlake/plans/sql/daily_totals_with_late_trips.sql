WITH silver AS (
    SELECT * EXCLUDE (file_year, file_month, in_file_month) FROM typed_trips WHERE in_file_month
),
inserted AS (
    SELECT * EXCLUDE (file_year, file_month, in_file_month)
    FROM typed_trips
    WHERE pickup_year * 100 + pickup_month < file_year * 100 + file_month
        AND pickup_year * 100 + pickup_month IN (SELECT file_year * 100 + file_month FROM raw_files)
    EXCEPT
    SELECT * FROM silver
)
SELECT
    pickup_year, pickup_month, pickup_dayofweek,
    count(*) AS total_trips,
    count(*) FILTER (is_new) AS inserted_trips,
    sum(total_amount) AS total_revenue
FROM (SELECT *, false AS is_new FROM silver UNION ALL SELECT *, true FROM inserted)
GROUP BY ALL
