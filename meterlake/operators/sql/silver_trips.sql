SELECT * EXCLUDE (file_year, file_month, in_file_month) FROM typed_trips
