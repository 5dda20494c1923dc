-- Processed trips with positive duration whose distance per hour exceeds 80.
SELECT trip_id, run_date, trip_distance, trip_duration, trip_distance / (trip_duration / 60) AS speed
FROM processed
WHERE trip_duration > 0 AND trip_distance / (trip_duration / 60) > 80
