-- Every alert against the daily load started last before it came in.
WITH runs AS (SELECT * FROM current_runs WHERE job_name = 'trip_etl_daily'
), latest AS (
    SELECT alert_id, arg_max(runs, (started_on, run_id)) AS run
    FROM alerts JOIN runs ON started_on <= received_at GROUP BY alert_id
)
SELECT d.alert_id, d.received_at, run.run_id AS last_run_id,
       CASE WHEN d.status IN ('bad_envelope', 'non_object') OR run IS NULL THEN 'error'
            WHEN run.completed_on > d.received_at OR run.state = 'RUNNING' THEN 'running'
            WHEN run.attempt >= 1 THEN 'limit_reached' ELSE 'retry' END AS decision
FROM decoded d LEFT JOIN latest USING (alert_id)
