-- Each listed file once: its batch, size, trip rows delivered from it, and whether
-- it is usable (readable, non-empty, no contract column missing or retyped).
WITH files AS (
    SELECT DISTINCT ON (file_path) file_path, run_date, size_bytes, columns FROM file_manifest
), delivered AS (
    SELECT source_file, count(*) AS n FROM trip_records GROUP BY 1
), broken AS (
    SELECT DISTINCT file_path FROM drift WHERE status IN ('missing', 'type_changed')
)
SELECT f.file_path, f.run_date, f.size_bytes AS bytes, coalesce(d.n, 0) AS rows,
       NOT (f.columns IS NULL OR coalesce(d.n, 0) = 0 OR b.file_path IS NOT NULL) AS usable
FROM files f
LEFT JOIN delivered d ON f.file_path = d.source_file
LEFT JOIN broken b ON f.file_path = b.file_path
