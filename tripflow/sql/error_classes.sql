-- Runs with an error message per job and first message line, with first and last start.
SELECT job_name,
       regexp_replace(regexp_extract(error_message, '^([^\r\n]*)', 1),
                      '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS error_class,
       count(*) AS runs, min(started_on) AS first_seen, max(started_on) AS last_seen
FROM current_runs
WHERE error_message IS NOT NULL
GROUP BY 1, 2
