-- uses: dedup_events
SELECT *, vaccination_datetime::DATE AS vaccination_date, split_part(_source_file, '_', 1) AS vaccine_type
FROM dedup_events
