SELECT
    table_path, lower(entry.col_name) AS column_name,
    first(entry.col_type ORDER BY modified_at, entry.col_type) FILTER (entry.col_type IS NOT NULL)
        AS data_type,
    count(DISTINCT entry.col_type) AS type_count,
    count(DISTINCT object_key) FILTER (is_live) AS live_files
FROM (SELECT *, unnest(file_columns) AS entry FROM listed_files)
WHERE entry.col_name IS NOT NULL
GROUP BY ALL
