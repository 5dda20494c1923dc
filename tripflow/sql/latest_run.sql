-- Each job's most recent run (latest start, ties to the greatest run id) and whether it is running.
SELECT job_name, run_id, state, state = 'RUNNING' AS is_running
FROM current_runs
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC, run_id DESC) = 1
