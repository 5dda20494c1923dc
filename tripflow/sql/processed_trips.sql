-- Processed trips: the kept raw rows, enriched with duration, cost ratios,
-- category and calendar parts, in the published column order.
SELECT
    CAST(VendorID AS INTEGER) AS vendorid,
    passenger_count,
    trip_distance,
    payment_type,
    total_amount,
    trip_duration,
    CASE WHEN trip_duration <= 10 THEN 'Short' WHEN trip_duration <= 30 THEN 'Medium' ELSE 'Long' END
        AS trip_category,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
    CASE WHEN trip_duration = 0 THEN NULL ELSE total_amount / trip_duration END AS cost_per_minute,
    total_amount / trip_distance AS cost_per_km,
    trip_id,
    PULocationID AS pulocationid,
    DOLocationID AS dolocationid,
    run_date
FROM kept
