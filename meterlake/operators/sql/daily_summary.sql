SELECT * EXCLUDE (table_name, pickup_hour) FROM first_summaries WHERE table_name = 'daily_summary'
