-- uses: feed_fields
SELECT field_no, field_name,
    CASE
        WHEN field_no BETWEEN 2 AND 12 OR field_no IN (15, 16, 17, 33, 34) THEN 'M'
        WHEN field_no IN (13, 14) THEN 'O'
        ELSE 'R'
    END AS field_class,
    count(_load_seq) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(*) FILTER (trim(value, ' ') <> '' AND CASE field_name
        WHEN 'nhs_number' THEN length(value) <> 10
        WHEN 'person_postcode' THEN length(value) > 8
        WHEN 'batch_number' THEN length(value) > 100
        WHEN 'person_gender_code' THEN value NOT IN ('0', '1', '2', '9')
        WHEN 'action_flag' THEN value NOT IN ('new', 'update', 'delete')
        WHEN 'primary_source' THEN value NOT IN ('TRUE', 'FALSE')
        WHEN 'dose_sequence' THEN NOT regexp_full_match(value, '[1-9]')
    END) AS breach_count,
    max(length(value))::INTEGER AS max_length
FROM feed_fields
LEFT JOIN (
    FROM raw_vaccinations
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (_source_file, _loaded_at, _load_seq))))
) USING (field_name)
GROUP BY ALL
