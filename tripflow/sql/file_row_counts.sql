-- Per raw file: its batch, rows read, rows kept by the cleaning and rows dropped.
WITH written AS (SELECT source_file, count(*) AS n FROM kept GROUP BY 1)
SELECT r.source_file, min(r.run_date) AS run_date, count(*) AS rows_read,
       coalesce(min(w.n), 0) AS rows_written, count(*) - coalesce(min(w.n), 0) AS rows_dropped
FROM trip_records r
LEFT JOIN written w ON r.source_file = w.source_file
GROUP BY r.source_file
