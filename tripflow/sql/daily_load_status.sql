-- Per run date of the daily trip load: attempts, first and last state, retry and recovery.
WITH r AS (
    SELECT *,
           row_number() OVER (PARTITION BY run_date ORDER BY started_on, run_id) AS first_pos,
           row_number() OVER (PARTITION BY run_date ORDER BY started_on DESC, run_id DESC) AS last_pos
    FROM current_runs
    WHERE job_name = 'trip_etl_daily'
), s AS (
    SELECT run_date,
           count(*) AS attempts,
           max(state) FILTER (WHERE first_pos = 1) AS first_state,
           max(state) FILTER (WHERE last_pos = 1) AS last_state,
           bool_or(attempt = 1) AS retried,
           bool_or(state = 'SUCCEEDED') AS loaded
    FROM r
    GROUP BY run_date
)
SELECT run_date, attempts, first_state, last_state, retried, loaded,
       retried AND loaded AND first_state <> 'SUCCEEDED' AS recovered
FROM s
