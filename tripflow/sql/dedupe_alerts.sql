-- One row per notification message: its earliest delivery and how many deliveries it had.
SELECT message_id, alert_id, received_at, deliveries
FROM (
    SELECT message_id, alert_id, received_at,
           count(*) OVER (PARTITION BY message_id) AS deliveries,
           row_number() OVER (PARTITION BY message_id ORDER BY received_at, alert_id) AS pos
    FROM alerts
) a
WHERE pos = 1
