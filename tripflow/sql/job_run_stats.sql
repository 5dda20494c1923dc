-- Per job: runs by final state, retries, success rate and median execution time.
SELECT job_name, runs, succeeded, failed, unfinished, retries,
       CASE WHEN succeeded + failed = 0 THEN NULL ELSE succeeded / (succeeded + failed) END AS success_rate,
       median_execution_s
FROM (
    SELECT job_name,
           count(*) AS runs,
           count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
           count(*) FILTER (WHERE state IN ('FAILED', 'ERROR', 'STOPPED', 'TIMEOUT')) AS failed,
           count(*) FILTER (WHERE state IN ('RUNNING', 'STARTING')) AS unfinished,
           count(*) FILTER (WHERE attempt = 1) AS retries,
           median(execution_time_s) AS median_execution_s
    FROM current_runs
    GROUP BY job_name
) s
