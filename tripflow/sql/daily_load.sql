-- Counts of the 2024-02-15 batch: rows, rows passing the row rules, their difference, rows written.
SELECT DATE '2024-02-15' AS run_date,
       (SELECT count(*) FROM trip_records WHERE run_date = DATE '2024-02-15') AS initial_count,
       (SELECT count(*) FROM passing WHERE run_date = DATE '2024-02-15') AS final_count,
       (SELECT count(*) FROM trip_records WHERE run_date = DATE '2024-02-15')
         - (SELECT count(*) FROM passing WHERE run_date = DATE '2024-02-15') AS rows_dropped,
       (SELECT count(*) FROM kept WHERE run_date = DATE '2024-02-15') AS written_count
