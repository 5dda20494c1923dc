-- Mean cost per minute (zero durations skipped) and per distance unit by hour and category.
SELECT pickup_hour, trip_category, count(*) AS trips, avg(cost_per_minute) AS avg_cost_per_minute,
       avg(cost_per_km) AS avg_cost_per_km
FROM processed
GROUP BY pickup_hour, trip_category
