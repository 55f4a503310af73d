-- uses: file_outcomes
SELECT file_name AS filename, message_id, file_size, checksum, received_at, status, record_count
FROM file_outcomes
WHERE folder = 'archive'
