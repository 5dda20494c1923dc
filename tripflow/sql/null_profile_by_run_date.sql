-- Per batch and load column: rows, NULLs, NaNs and their combined rate.
SELECT run_date, c.name AS "column", count(*) AS rows,
       count(*) FILTER (WHERE c.is_null) AS nulls,
       count(*) FILTER (WHERE c.is_nan) AS nans,
       (count(*) FILTER (WHERE c.is_null) + count(*) FILTER (WHERE c.is_nan)) / count(*) AS null_rate
FROM trip_records,
     LATERAL (VALUES
         ('VendorID', VendorID IS NULL, false),
         ('tpep_pickup_datetime', tpep_pickup_datetime IS NULL, false),
         ('tpep_dropoff_datetime', tpep_dropoff_datetime IS NULL, false),
         ('passenger_count', passenger_count IS NULL, false),
         ('trip_distance', trip_distance IS NULL, coalesce(isnan(trip_distance), false)),
         ('PULocationID', PULocationID IS NULL, false),
         ('DOLocationID', DOLocationID IS NULL, false),
         ('payment_type', payment_type IS NULL, false),
         ('total_amount', total_amount IS NULL, coalesce(isnan(total_amount), false))
     ) c(name, is_null, is_nan)
GROUP BY 1, 2
