-- Kept trips and revenue per pickup zone in 15-minute pickup windows aligned to the hour.
SELECT CAST(PULocationID AS INTEGER) AS pulocationid, window_start,
       window_start + INTERVAL 15 MINUTES AS window_end,
       count(*) AS trips, sum(total_amount) AS revenue
FROM (
    SELECT *, date_trunc('hour', tpep_pickup_datetime)
              + to_minutes(CAST(15 * (minute(tpep_pickup_datetime) // 15) AS BIGINT)) AS window_start
    FROM kept
) k
GROUP BY 1, 2
