SELECT
    table_path, partition_year, partition_month, table_segments[1] AS layer,
    CASE count(*) FILTER (is_live) WHEN 0 THEN 'deprecated' WHEN count(*) THEN 'new' ELSE 'kept' END
        AS crawl_state,
    count(*) FILTER (is_live) AS data_files,
    CAST(sum(if(is_live, size_bytes, 0)) AS BIGINT) AS total_bytes
FROM listed_files
GROUP BY ALL
