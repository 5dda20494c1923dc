-- Per batch: rows, rows passing the row rules, their difference, and rows inside the pickup range.
WITH r AS (SELECT run_date, count(*) AS n FROM trip_records GROUP BY 1),
     p AS (SELECT run_date, count(*) AS n FROM passing GROUP BY 1),
     k AS (SELECT run_date, count(*) AS n FROM kept GROUP BY 1)
SELECT r.run_date, r.n AS initial_count, coalesce(p.n, 0) AS final_count,
       r.n - coalesce(p.n, 0) AS rows_dropped, coalesce(k.n, 0) AS written_count
FROM r
LEFT JOIN p ON r.run_date = p.run_date
LEFT JOIN k ON r.run_date = k.run_date
