SELECT * FROM first_summaries WHERE NOT (pickup_year = 2024 AND pickup_month = 2)
UNION ALL
SELECT * FROM current_summaries WHERE pickup_year = 2024 AND pickup_month = 2
