-- Raw rows read, rows that pass the row rules, rows dropped and rows in the date range.
WITH r AS (
    SELECT *,
           round((epoch(date_trunc('second', tpep_dropoff_datetime))
                  - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0, 2) AS trip_duration
    FROM trip_records
), f AS (
    SELECT * FROM r
    WHERE trip_distance > 0 AND NOT isnan(trip_distance)
      AND VendorID IS NOT NULL AND passenger_count IS NOT NULL
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
      AND trip_duration IS NOT NULL
)
SELECT (SELECT count(*) FROM r) AS initial_count,
       (SELECT count(*) FROM f) AS final_count,
       (SELECT count(*) FROM r) - (SELECT count(*) FROM f) AS rows_dropped,
       (SELECT count(*) FROM f
        WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
           AS written_count
