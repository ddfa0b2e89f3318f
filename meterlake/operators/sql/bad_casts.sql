WITH judged AS (
    SELECT *, cell IS NOT NULL AND CASE
        WHEN column_name LIKE 'tpep%' THEN as_time IS NULL
        WHEN column_name IN ('vendorid', 'passenger_count', 'pulocationid', 'dolocationid')
            THEN TRY_CAST(trunc(as_number) AS INT) IS NULL
        ELSE as_number IS NULL
    END AS lost
    FROM parsed_cells
)
SELECT
    file_year, file_month, column_name,
    count(*) AS total_rows,
    count(*) - count(cell) AS null_rows,
    count(*) FILTER (lost) AS bad_cast_rows,
    CAST(max(length(cell)) FILTER (lost) AS INT) AS longest_bad
FROM judged
GROUP BY ALL
