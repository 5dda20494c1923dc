-- Per run date of the listed files (each once): files, first and last landing,
-- files landed before the date began or on a later day, and the largest lag in hours.
WITH files AS (
    SELECT DISTINCT ON (file_path) file_path, run_date, landed_at FROM file_manifest
)
SELECT run_date, count(*) AS files, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       count(*) FILTER (WHERE landed_at < CAST(run_date AS TIMESTAMP)) AS early_files,
       count(*) FILTER (WHERE landed_at >= CAST(run_date + INTERVAL 1 DAY AS TIMESTAMP)) AS late_files,
       max((epoch_us(landed_at) - epoch_us(CAST(run_date AS TIMESTAMP))) / 3600000000.0) AS max_lag_hours
FROM files
GROUP BY run_date
