-- uses: validate_status
SELECT _loaded_at::DATE AS load_date, string_split(_source_file, '_')[4] AS sender, count(*) AS record_count,
    count(*) FILTER (validation_status = 'missing_mandatory') AS missing_count,
    count(*) FILTER (validation_status LIKE 'invalid%') AS invalid_count,
    record_count >= 20 AND (missing_count + invalid_count) * 10 > record_count AS is_alert
FROM validate_status
GROUP BY load_date, sender
