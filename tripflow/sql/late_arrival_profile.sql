-- Rows per batch and days between pickup date and batch date.
SELECT run_date, CAST(run_date - CAST(tpep_pickup_datetime AS DATE) AS INTEGER) AS lag_days, count(*) AS trips
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
