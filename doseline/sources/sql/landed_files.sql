SELECT 'inbox' AS folder, *, octet_length(file_bytes) AS file_size FROM inbox_files
UNION ALL
SELECT 'archive', *, octet_length(file_bytes) FROM archive_files
