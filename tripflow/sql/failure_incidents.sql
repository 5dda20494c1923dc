-- Failed first tries with all their retries, found by following retries step by step.
WITH RECURSIVE runs AS (SELECT DISTINCT * FROM run_attempts
), chains AS (
    SELECT attempt_id AS first_id, attempt_id FROM runs WHERE retry_of IS NULL
    UNION ALL
    SELECT first_id, runs.attempt_id FROM chains JOIN runs ON runs.retry_of = chains.attempt_id
), retried AS (
    SELECT first_id, count(*) AS retries, count_if(state = 'SUCCEEDED') AS good,
           count_if(state IN ('RUNNING', 'STARTING')) AS still_open, min(completed_on) FILTER (state = 'SUCCEEDED') AS recovered_at
    FROM chains JOIN runs USING (attempt_id) WHERE attempt_id <> first_id GROUP BY first_id
)
SELECT attempt_id, job_name, run_date, completed_on AS failed_at, coalesce(retries, 0) AS retries,
       coalesce(retries, 0) > 1 AS over_limit,
       CASE WHEN retries IS NULL THEN 'not_retried' WHEN good > 0 THEN 'recovered' WHEN still_open > 0 THEN 'pending'
            ELSE 'needs_intervention' END AS outcome,
       recovered_at, (epoch_us(recovered_at) - epoch_us(completed_on)) / 1000000.0 AS recovery_s
FROM runs LEFT JOIN retried ON first_id = attempt_id
WHERE retry_of IS NULL AND state IN ('FAILED', 'ERROR', 'STOPPED', 'TIMEOUT')
