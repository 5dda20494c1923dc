-- Per run date of the listed files: files, unreadable files, files missing or
-- retyping a contract column, files with extra columns, and the drifted column names.
WITH files AS (
    SELECT DISTINCT ON (file_path) file_path, run_date, columns FROM file_manifest
), per_file AS (
    SELECT file_path,
           bool_or(status IN ('missing', 'type_changed')) AS drifted,
           bool_or(status = 'extra') AS extra
    FROM drift GROUP BY file_path
), names AS (
    SELECT f.run_date, string_agg(DISTINCT d."column", ',' ORDER BY d."column") AS drifted_columns
    FROM drift d JOIN files f ON d.file_path = f.file_path
    WHERE d.status IN ('missing', 'type_changed')
    GROUP BY f.run_date
)
SELECT f.run_date, count(*) AS files,
       count(*) FILTER (WHERE f.columns IS NULL) AS unreadable_files,
       count(*) FILTER (WHERE coalesce(p.drifted, false)) AS drifted_files,
       count(*) FILTER (WHERE coalesce(p.extra, false)) AS extra_column_files,
       min(n.drifted_columns) AS drifted_columns
FROM files f
LEFT JOIN per_file p ON f.file_path = p.file_path
LEFT JOIN names n ON f.run_date = n.run_date
GROUP BY f.run_date
