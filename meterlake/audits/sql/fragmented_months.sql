SELECT
    table_path, partition_year, partition_month,
    count(*) AS data_files,
    CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
    greatest(CAST(ceil(total_bytes / (256 * 1024 * 1024)) AS BIGINT), 1) AS needed_files
FROM listed_files
WHERE is_live
GROUP BY table_path, partition_year, partition_month
HAVING data_files > needed_files * 1.5
