-- Seconds between the end of failed runs and the start of their first retry, per job.
WITH runs AS (SELECT DISTINCT * FROM run_attempts
), delays AS (
    SELECT f.attempt_id, any_value(f.job_name) AS job_name,
           (epoch_us(min(r.started_on)) - epoch_us(any_value(f.completed_on))) / 1000000.0 AS delay
    FROM runs f LEFT JOIN runs r ON r.retry_of = f.attempt_id
    WHERE f.state IN ('FAILED', 'ERROR', 'STOPPED', 'TIMEOUT') AND f.completed_on IS NOT NULL GROUP BY f.attempt_id
)
SELECT job_name, count(*) AS failed_runs, count(delay) AS retried, count(*) FILTER (delay < 60) AS early,
       min(delay) AS min_delay_s, median(delay) AS median_delay_s, max(delay) AS max_delay_s
FROM delays GROUP BY job_name
