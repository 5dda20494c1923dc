-- Passing rows dropped only by the pickup-date range, per pickup year and month.
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       count(*) AS trips, min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM passing
WHERE CAST(tpep_pickup_datetime AS DATE) NOT BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY 1, 2
