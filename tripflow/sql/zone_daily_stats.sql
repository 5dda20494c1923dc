-- Trips, revenue, mean distance and mean duration per pickup zone and date.
SELECT pulocationid, pickup_date, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_distance, avg(trip_duration) AS avg_duration
FROM processed
GROUP BY pulocationid, pickup_date
