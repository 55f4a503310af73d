-- uses: landed_files
SELECT folder, file_name, file_size, strftime(received_at, '%Y-%m-%dT%H:%M:%S') AS modified,
    row_number() OVER (PARTITION BY folder ORDER BY file_name) AS list_no
FROM landed_files
