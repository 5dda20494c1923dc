-- Decoded notifications per day, alarm name, reason and status: deliveries and distinct messages.
SELECT CAST(received_at AS DATE) AS alert_date, alarm_name, reason, status,
       count(*) AS deliveries, count(DISTINCT message_id) AS messages
FROM decoded
GROUP BY 1, 2, 3, 4
