SELECT * EXCLUDE (table_name, avg_tip_amount, avg_passengers)
FROM first_summaries
WHERE table_name = 'hourly_demand'
