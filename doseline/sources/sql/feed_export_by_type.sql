SELECT vaccine_type, vaccine_type || '_Vaccinations_v5_ABC123_20240901T00000000.csv' AS feed_name,
    count(*) AS record_count,
    count(DISTINCT regexp_replace(coalesce(unique_id, ''), '[\r\n]', ' ', 'g')) AS distinct_ids
FROM raw_vaccinations
JOIN vaccine_types ON vaccine_type = split_part(_source_file, '_', 1)
GROUP BY ALL
