-- Each trip-load alert with the daily load run most recently started at or before
-- its arrival (ties to the greatest run id), that run's state and the lag in whole seconds.
WITH a AS (
    SELECT * FROM decoded WHERE starts_with(alarm_name, 'trip-etl')
), r AS (
    SELECT * FROM current_runs WHERE job_name = 'trip_etl_daily'
), m AS (
    SELECT a.alert_id, a.alarm_name, a.received_at, r.run_id, r.state, r.started_on,
           row_number() OVER (PARTITION BY a.alert_id ORDER BY r.started_on DESC, r.run_id DESC) AS pos
    FROM a
    LEFT JOIN r ON r.started_on <= a.received_at
)
SELECT alert_id, alarm_name, run_id, state AS run_state,
       (epoch_us(received_at) - epoch_us(started_on)) // 1000000 AS lag_s
FROM m
WHERE pos = 1
