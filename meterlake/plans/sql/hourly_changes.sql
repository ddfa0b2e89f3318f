SELECT
    pickup_year, pickup_month, pickup_dayofweek, pickup_hour,
    pickup_year * 100 + pickup_month IN (SELECT file_year * 100 + file_month FROM reissued_trips)
        AS rebuilt,
    earlier.total_trips AS old_trips, later.total_trips AS new_trips,
    earlier.total_revenue AS old_revenue, later.total_revenue AS new_revenue
FROM (SELECT * FROM first_summaries WHERE table_name = 'hourly_demand') AS earlier
FULL JOIN (SELECT * FROM current_summaries WHERE table_name = 'hourly_demand') AS later
    USING (pickup_year, pickup_month, pickup_dayofweek, pickup_hour)
