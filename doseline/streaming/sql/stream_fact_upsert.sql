-- uses: dedup_events_over_raw_with_inbox
SELECT unique_id AS vaccination_event_id,
    * EXCLUDE (unique_id, _source_file, _loaded_at, _load_seq, validation_status, _row_rank), _source_file, _loaded_at
FROM dedup_events_over_raw_with_inbox
