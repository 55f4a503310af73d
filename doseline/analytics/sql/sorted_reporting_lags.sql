-- uses: dedup_events
SELECT string_split(_source_file, '_')[4] AS sender,
    list_sort(list(floor((epoch_us(first_loaded_at) - epoch_us(vaccination_datetime)) / 1000000)::BIGINT)) AS lags
FROM dedup_events
JOIN (SELECT unique_id, min(_loaded_at) AS first_loaded_at FROM raw_vaccinations GROUP BY ALL) USING (unique_id)
GROUP BY ALL
