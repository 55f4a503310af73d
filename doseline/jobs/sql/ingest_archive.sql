-- uses: file_outcomes
SELECT file_name, status, record_count, (sum(record_count) OVER ())::BIGINT AS total_records
FROM file_outcomes
WHERE folder = 'archive'
