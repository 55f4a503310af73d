-- uses: feed_files
SELECT unnest(['move_to_processing', if(text IS NULL, 'error', 'archive')]) AS event,
    message_id, file_name AS filename, file_size AS size, checksum, received_text AS received_at
FROM feed_files
WHERE folder = 'inbox'
