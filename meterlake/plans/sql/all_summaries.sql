SELECT * FROM first_summaries
