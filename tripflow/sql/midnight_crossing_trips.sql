-- Per pickup date of kept trips: trips, trips whose dropoff date is later, their
-- share, and the largest gap in days between pickup and dropoff dates.
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE CAST(tpep_dropoff_datetime AS DATE) > CAST(tpep_pickup_datetime AS DATE)) AS crossing,
       count(*) FILTER (WHERE CAST(tpep_dropoff_datetime AS DATE) > CAST(tpep_pickup_datetime AS DATE)) / count(*)
           AS share,
       CAST(max(CAST(tpep_dropoff_datetime AS DATE) - CAST(tpep_pickup_datetime AS DATE)) AS INTEGER) AS max_days
FROM kept
GROUP BY 1
