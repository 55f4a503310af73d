-- uses: feed_files
SELECT folder, file_name, file_size,
    greatest(len(regexp_extract_all(bytes, '0D 0A |0D |0A ')) - regexp_matches(bytes, '0[AD] $')::INTEGER, 0)
        AS row_count,
    split_part(file_name[:-5], '_', 1) AS vaccine_type, strftime(received_at, '%Y-%m-%dT%H:%M:%S') AS modified
FROM (SELECT *, regexp_replace(hex(file_bytes), '..', '\0 ', 'g') AS bytes FROM feed_files)
