SELECT entry ->> 'message_id' AS message_id, entry ->> 'filename' AS filename, entry ->> 'event' AS event,
    TRY_CAST(entry ->> 'timestamp' AS TIMESTAMP) AS logged_at,
    if(json_type(entry, 'error') = 'VARCHAR', entry ->> 'error', NULL) AS error
FROM (SELECT TRY_CAST(log_line AS JSON) AS entry FROM mailbox_log)
WHERE json_type(entry, 'message_id') = 'VARCHAR' AND json_type(entry, 'filename') = 'VARCHAR'
    AND event IN ('move_to_processing', 'archive', 'error') AND logged_at IS NOT NULL
    AND regexp_full_match(entry ->> 'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
