-- Trips under way at every second at which one starts or ends, and at the start of every hour.
WITH trips AS (
    SELECT DISTINCT trip_id, date_trunc('second', tpep_pickup_datetime) AS a, date_trunc('second', tpep_dropoff_datetime) AS b
    FROM kept WHERE date_trunc('second', tpep_dropoff_datetime) > date_trunc('second', tpep_pickup_datetime)
), changes AS (
    SELECT a AS moment, 1 AS change FROM trips UNION ALL SELECT b, -1 FROM trips
    UNION ALL SELECT range, 0 FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR)
), levels AS (SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS n FROM changes GROUP BY moment
), stretches AS (
    SELECT date_trunc('hour', moment) AS hour_start, moment, n,
           epoch(least(coalesce(lead(moment) OVER (ORDER BY moment), TIMESTAMP '2024-04-01'), TIMESTAMP '2024-04-01') - moment) AS lasts
    FROM levels WHERE moment < TIMESTAMP '2024-04-01'
)
SELECT hour_start, CAST(max(n) AS BIGINT) AS peak, arg_max(moment, (n, -epoch(moment))) AS peak_at, sum(n * lasts) / 3600.0 AS mean_under_way
FROM stretches GROUP BY hour_start HAVING max(n) > 0
