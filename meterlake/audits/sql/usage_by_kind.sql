SELECT
    split_part(object_key, '/', 1) AS top_folder,
    CASE
        WHEN object_key IN (SELECT object_key FROM listed_files)
            THEN if(size_bytes = 0 OR file_columns IS NULL, 'broken_data', 'data')
        WHEN regexp_matches(object_key, '/_temporary/|/\.spark-staging-') THEN 'leftover'
        WHEN regexp_matches(object_key, '(/|/_SUCCESS|\.crc)\z') THEN 'marker'
        ELSE 'other'
    END AS kind,
    count(*) AS objects,
    CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
    min(modified_at) AS oldest_write
FROM (SELECT DISTINCT * FROM lake_objects QUALIFY listed_on = max(listed_on) OVER ())
GROUP BY top_folder, kind
