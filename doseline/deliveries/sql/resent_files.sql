-- uses: feed_files
SELECT folder, file_name, checksum,
    first(folder) OVER copies AS original_folder, first(file_name) OVER copies AS original_name
FROM feed_files
WHERE file_size > 0
WINDOW copies AS (PARTITION BY checksum ORDER BY received_at, folder, file_name)
QUALIFY row_number() OVER copies > 1
