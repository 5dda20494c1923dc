-- Trips, revenue and mean duration per pickup date and hour.
SELECT pickup_date, pickup_hour, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_duration) AS avg_duration
FROM processed
GROUP BY pickup_date, pickup_hour
