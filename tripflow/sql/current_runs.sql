-- Each job run once, as its latest observation (rows sharing run_id and observed_at are copies).
SELECT *
FROM job_runs
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY observed_at DESC) = 1
