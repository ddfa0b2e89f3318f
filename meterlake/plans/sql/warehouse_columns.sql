WITH counted AS (
    SELECT table_name, count(COLUMNS(first_summaries.* EXCLUDE (table_name)))
    FROM (VALUES ('daily_summary'), ('hourly_demand')) AS tables (table_name)
    LEFT JOIN first_summaries USING (table_name)
    GROUP BY table_name
)
SELECT
    table_name,
    name AS column_name,
    CASE WHEN name LIKE 'pickup%' THEN 'int' WHEN name = 'total_trips' THEN 'bigint'
        ELSE 'double' END
        AS data_type,
    value AS filled_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name)))
WHERE if(
    table_name = 'daily_summary',
    name <> 'pickup_hour',
    name NOT IN ('avg_tip_amount', 'avg_passengers')
)
