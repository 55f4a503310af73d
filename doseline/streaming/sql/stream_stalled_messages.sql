-- uses: message_outcomes, log_entries
SELECT message_id, filename, started_at, ended_at, if(ended_at IS NULL, 'unfinished', 'slow') AS stall
FROM message_outcomes
WHERE coalesce(ended_at, (SELECT max(logged_at) FROM log_entries)) > started_at + INTERVAL 600 SECOND
