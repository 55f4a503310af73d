-- uses: dedup_events, event_cells, event_cells_over_raw_before_may, feed_fields
SELECT unique_id AS vaccination_event_id, if(is_known, 'updated', 'inserted') AS change_type, changed_fields,
    _source_file, _loaded_at
FROM dedup_events
LEFT JOIN (
    SELECT unique_id, true AS is_known,
        string_agg(field, ',' ORDER BY field_no) FILTER (later.value IS DISTINCT FROM earlier.value) AS changed_fields
    FROM event_cells AS later
    JOIN event_cells_over_raw_before_may AS earlier USING (unique_id, field)
    JOIN feed_fields ON field_name = replace(field, 'vaccination_datetime', 'date_and_time')
    GROUP BY unique_id
) USING (unique_id)
WHERE is_known IS NULL OR changed_fields IS NOT NULL
