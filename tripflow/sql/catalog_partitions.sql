-- Processed rows per batch, for batches with any.
SELECT run_date, count(*) AS rows FROM processed GROUP BY 1
