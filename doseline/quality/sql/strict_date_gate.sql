-- uses: parse_types
SELECT _source_file, column_name, count(*) AS bad_rows, min(_load_seq) AS first_line,
    first(text ORDER BY _load_seq, text) AS first_value
FROM (
    SELECT _source_file, _load_seq,
        unnest(['person_dob', 'date_and_time', 'recorded_date', 'expiry_date']) AS column_name,
        unnest([r.person_dob, r.date_and_time, r.recorded_date, r.expiry_date]) AS text,
        unnest([p.person_dob, p.vaccination_datetime, p.recorded_date, p.expiry_date]) AS parsed
    FROM raw_vaccinations AS r
    JOIN (SELECT DISTINCT * FROM parse_types) AS p USING (_source_file, _loaded_at, _load_seq)
)
WHERE text IS NOT NULL AND parsed IS NULL
GROUP BY ALL
