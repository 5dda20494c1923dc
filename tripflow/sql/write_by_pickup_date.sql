-- Processed rows per pickup date.
SELECT pickup_date, count(*) AS trips FROM processed GROUP BY 1
