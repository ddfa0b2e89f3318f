WITH offers AS (
    SELECT is_reissue, file_year, file_month, revision, count(*) AS offered_rows
    FROM published_rows
    GROUP BY ALL
)
SELECT
    if(is_reissue, 'reissued_trips', 'raw_trips') AS source_table, file_year, file_month, revision,
    printf(
        'bronze/trips/year=%04d/month=%02d/yellow_tripdata_%04d-%02d.parquet',
        file_year, file_month, file_year, file_month
    ) AS bronze_key,
    if(row_number() OVER in_turn = 1, 'landed', 'skipped') AS outcome,
    first_value(offered_rows) OVER in_turn AS stored_rows
FROM offers
WINDOW in_turn AS (PARTITION BY file_year, file_month ORDER BY is_reissue, revision)
