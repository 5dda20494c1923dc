-- Trip ids delivered more than once: deliveries, batches, first and last batch, exact copies.
SELECT trip_id, count(*) AS deliveries, count(DISTINCT run_date) AS batches,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date,
       count(*) - count(DISTINCT t) AS exact_copies
FROM trip_records t
GROUP BY trip_id
HAVING count(*) > 1
