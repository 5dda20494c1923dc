-- Per batch, processed trips with zero or negative duration and the smallest such duration.
SELECT run_date,
       count(*) FILTER (WHERE trip_duration = 0) AS zero_duration,
       count(*) FILTER (WHERE trip_duration < 0) AS negative_duration,
       min(trip_duration) AS min_duration
FROM processed
WHERE trip_duration <= 0
GROUP BY run_date
