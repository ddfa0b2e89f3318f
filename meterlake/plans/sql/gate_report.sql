SELECT
    file_year, file_month, clean_rows AS silver_rows, quality_status,
    quality_status = 'PASSED' AS published,
    if(published, clean_rows, 0) AS gold_trips
FROM month_statuses
