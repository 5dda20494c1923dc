-- Per batch of the file list: files, files set aside, processed rows from usable
-- files, and raw rows from unusable ones.
WITH per_date AS (
    SELECT run_date, count(*) AS files_total, count(*) FILTER (WHERE NOT usable) AS files_quarantined
    FROM audit GROUP BY 1
), loaded AS (
    SELECT a.run_date, count(*) AS n
    FROM kept k JOIN audit a ON k.source_file = a.file_path
    WHERE a.usable GROUP BY 1
), quarantined AS (
    SELECT a.run_date, count(*) AS n
    FROM trip_records t JOIN audit a ON t.source_file = a.file_path
    WHERE NOT a.usable GROUP BY 1
)
SELECT d.run_date, d.files_total, d.files_quarantined,
       coalesce(l.n, 0) AS rows_loaded, coalesce(q.n, 0) AS rows_quarantined
FROM per_date d
LEFT JOIN loaded l ON d.run_date = l.run_date
LEFT JOIN quarantined q ON d.run_date = q.run_date
