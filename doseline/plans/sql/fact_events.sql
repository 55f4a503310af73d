-- uses: dedup_events
SELECT unique_id AS vaccination_event_id,
    * EXCLUDE (unique_id, _source_file, _loaded_at, _load_seq, validation_status, _row_rank),
    true AS _is_current, _loaded_at
FROM dedup_events
