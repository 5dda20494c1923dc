-- Raw rows whose total differs from the sum of its fare parts (NULL parts count 0) by over half a cent.
SELECT trip_id, run_date, total_amount, parts, total_amount - parts AS diff
FROM (
    SELECT trip_id, run_date, total_amount,
           coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
           + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
           + coalesce(congestion_surcharge, 0) + coalesce(Airport_fee, 0) AS parts
    FROM trip_records
) t
WHERE total_amount IS NOT NULL AND NOT isnan(total_amount) AND abs(total_amount - parts) > 0.005
