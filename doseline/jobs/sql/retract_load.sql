-- uses: dedup_events, dedup_events_over_raw_without_largest_load
SELECT unique_id AS vaccination_event_id,
    CASE WHEN earlier._loaded_at IN (SELECT _loaded_at FROM raw_without_largest_load) THEN 'unchanged'
        WHEN later._loaded_at IS NULL THEN 'removed' ELSE 'reverted' END AS change_type,
    later._source_file, later._loaded_at, later._load_seq, later.nhs_number, later.action_flag,
    later.vaccination_datetime, later.site_code
FROM dedup_events AS earlier LEFT JOIN dedup_events_over_raw_without_largest_load AS later USING (unique_id)
