SELECT * FROM first_summaries WHERE pickup_year = 2024 AND pickup_month = 2
