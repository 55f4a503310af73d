-- uses: feed_files
SELECT message_id, file_name AS filename, file_size AS size, checksum, received_text AS received_at
FROM feed_files
WHERE folder = 'inbox'
