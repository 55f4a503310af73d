-- uses: log_entries
SELECT message_id, min(filename) AS filename,
    min(logged_at) FILTER (event = 'move_to_processing') AS started_at,
    min(logged_at) FILTER (event <> 'move_to_processing') AS ended_at,
    CASE WHEN bool_or(event = 'archive') THEN 'archived' WHEN bool_or(event = 'error') THEN 'failed' ELSE 'pending' END
        AS outcome,
    min(error) FILTER (event = 'error') AS error_text
FROM log_entries
GROUP BY message_id
