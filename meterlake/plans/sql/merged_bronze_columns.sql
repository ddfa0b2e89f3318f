WITH earlier AS (SELECT lower(column_name) AS column_name, column_type FROM (DESCRIBE raw_trips)),
later AS (SELECT lower(column_name) AS column_name, column_type FROM (DESCRIBE reissued_trips)),
merged AS (SELECT * FROM raw_trips UNION ALL BY NAME SELECT * FROM reissued_trips),
filled AS (
    SELECT lower(name) AS column_name, value AS filled_rows
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM merged) ON COLUMNS(*))
)
SELECT
    column_name,
    CASE WHEN later.column_type IS NULL THEN 'old' WHEN earlier.column_type IS NULL THEN 'new'
        ELSE 'both' END AS found_in,
    coalesce(earlier.column_type <> later.column_type, false) AS retyped,
    CASE coalesce(earlier.column_type, later.column_type)
        WHEN 'INTEGER' THEN 'int'
        WHEN 'VARCHAR' THEN 'string'
        ELSE lower(coalesce(earlier.column_type, later.column_type))
    END AS data_type,
    filled_rows,
    (SELECT count(*) FROM merged) - filled_rows AS null_rows
FROM earlier FULL JOIN later USING (column_name) JOIN filled USING (column_name)
WHERE column_name NOT IN ('file_year', 'file_month', 'revision')
