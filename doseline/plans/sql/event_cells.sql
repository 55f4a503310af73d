-- uses: dedup_events
SELECT unique_id, field, value
FROM (
    SELECT COLUMNS(* EXCLUDE (_source_file, _loaded_at, _load_seq, validation_status, _row_rank))::VARCHAR
    FROM dedup_events
) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE unique_id)))
