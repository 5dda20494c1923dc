-- Raw trip rows that pass the distance and completeness rules, with their
-- rounded duration: positive distance, and no NULL or NaN in vendor,
-- passenger count, distance, amount or duration.
SELECT *
FROM (
    SELECT *,
           round((epoch(date_trunc('second', tpep_dropoff_datetime))
                  - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0, 2) AS trip_duration
    FROM trip_records
    WHERE trip_distance > 0
) t
WHERE VendorID IS NOT NULL
  AND passenger_count IS NOT NULL
  AND NOT isnan(trip_distance)
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND trip_duration IS NOT NULL
