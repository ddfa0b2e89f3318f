SELECT * EXCLUDE (file_year, file_month, in_file_month)
FROM typed_trips
WHERE in_file_month AND file_year = 2024 AND file_month = 2
