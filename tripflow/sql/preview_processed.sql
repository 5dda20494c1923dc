-- The first 100 processed rows by trip id, then batch date.
SELECT * FROM processed ORDER BY trip_id, run_date LIMIT 100
