-- uses: feed_records
SELECT * EXCLUDE (folder) REPLACE (TIMESTAMP '9999-01-01' AS _loaded_at)
FROM feed_records
WHERE folder = 'inbox' OR _source_file NOT IN (SELECT file_name FROM inbox_files)
