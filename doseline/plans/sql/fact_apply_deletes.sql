-- uses: validate_status
SELECT * EXCLUDE (validation_status)
FROM (
    SELECT DISTINCT ON (unique_id, unique_id_uri) *
    FROM validate_status
    WHERE validation_status = 'valid' AND action_flag IS NOT NULL
    ORDER BY _loaded_at DESC, _source_file DESC, _load_seq DESC
)
WHERE action_flag <> 'delete'
