-- Each notification's alarm name, reason and parse status, from the message string
-- of the envelope's first record (a JSON object, other JSON, or plain text).
WITH env AS (
    SELECT alert_id, received_at, message_id,
           CASE WHEN json_valid(envelope)
                     AND json_type(envelope, '$.Records[0].Sns.Message') = 'VARCHAR'
                THEN json_extract_string(envelope, '$.Records[0].Sns.Message') END AS msg
    FROM alerts
), parsed AS (
    SELECT *,
           CASE WHEN msg IS NULL THEN 'bad_envelope'
                WHEN NOT json_valid(msg) THEN 'text'
                WHEN json_type(msg) = 'OBJECT' THEN 'object'
                ELSE 'non_object' END AS status
    FROM env
)
SELECT alert_id, received_at, message_id,
       CASE status
           WHEN 'object' THEN CASE WHEN json_exists(msg, '$.AlarmName')
                                   THEN json_extract_string(msg, '$.AlarmName') ELSE 'Unknown' END
           WHEN 'text' THEN 'Unknown' END AS alarm_name,
       CASE status
           WHEN 'object' THEN CASE WHEN json_exists(msg, '$.AlarmDescription')
                                        THEN json_extract_string(msg, '$.AlarmDescription')
                                   WHEN json_exists(msg, '$.Reason')
                                        THEN json_extract_string(msg, '$.Reason')
                                   ELSE 'Unknown' END
           WHEN 'text' THEN 'Unknown' END AS reason,
       status
FROM parsed
