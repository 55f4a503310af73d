-- uses: landed_files
SELECT *, sha256(file_bytes) AS checksum, regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', '') AS text,
    replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS received_text,
    sha256(file_name || received_text)[:16] AS message_id
FROM landed_files
WHERE file_name LIKE '%.csv'
