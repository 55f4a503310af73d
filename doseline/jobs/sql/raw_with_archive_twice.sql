-- uses: raw_with_archive, archive_load
FROM raw_with_archive UNION ALL BY NAME SELECT * REPLACE (_loaded_at + INTERVAL 1 DAY AS _loaded_at) FROM archive_load
