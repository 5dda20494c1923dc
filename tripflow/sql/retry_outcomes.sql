-- Each retry run's final state and outcome, with the notification text.
WITH retry AS (
    SELECT *
    FROM job_runs
    WHERE attempt = 1
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY observed_at DESC) = 1
), final AS (
    SELECT job_name, run_id,
           CASE WHEN state IN ('SUCCEEDED', 'FAILED', 'STOPPED', 'TIMEOUT') THEN state
                WHEN observed_at - started_on >= INTERVAL 600 SECONDS THEN 'TIMEOUT'
                ELSE state END AS final_state
    FROM retry
), judged AS (
    SELECT *,
           CASE WHEN final_state = 'SUCCEEDED' THEN 'recovered'
                WHEN final_state IN ('FAILED', 'STOPPED', 'TIMEOUT') THEN 'needs_intervention'
                ELSE 'pending' END AS outcome
    FROM final
)
SELECT job_name, run_id, final_state, outcome,
       CASE outcome
           WHEN 'recovered' THEN 'Retried Glue job succeeded.' || chr(10)
                || 'JobRunId: ' || run_id || ', Final Status: ' || final_state
           WHEN 'needs_intervention' THEN 'Retried Glue job also failed. Manual intervention required.' || chr(10)
                || 'JobRunId: ' || run_id || ', Final Status: ' || final_state
       END AS message
FROM judged
