-- Every raw row the cleaning drops, with the first rule it fails.
WITH flags AS (
    SELECT trip_id, run_date, source_file,
           coalesce(trip_distance > 0, false) AS distance_ok,
           VendorID IS NOT NULL AND passenger_count IS NOT NULL
             AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
             AND total_amount IS NOT NULL AND NOT isnan(total_amount)
             AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AS complete,
           coalesce(CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31', false)
             AS in_range
    FROM trip_records
)
SELECT trip_id, run_date, source_file,
       CASE WHEN NOT distance_ok THEN 'bad_distance' WHEN NOT complete THEN 'incomplete'
            ELSE 'out_of_range' END AS reason
FROM flags
WHERE NOT (distance_ok AND complete AND in_range)
