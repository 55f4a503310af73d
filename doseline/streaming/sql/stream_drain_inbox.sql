-- uses: landed_files, stream_file_errors
SELECT CASE WHEN status IS NULL THEN 'inbox' WHEN status = 'error' THEN 'failed' ELSE 'archive' END AS folder,
    file_name, file_size, coalesce(record_count, 0) AS loaded_records
FROM landed_files LEFT JOIN stream_file_errors USING (file_name)
WHERE landed_files.folder = 'inbox'
UNION ALL
SELECT folder, file_name, file_size, 0
FROM landed_files
WHERE folder = 'archive' AND file_name NOT IN (SELECT file_name FROM stream_file_errors WHERE status <> 'error')
