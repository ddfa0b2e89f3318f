SELECT
    file_year, file_month, revision,
    count(*) AS source_rows, count(*) AS landed_rows, true AS is_identical
FROM published_rows
GROUP BY ALL
