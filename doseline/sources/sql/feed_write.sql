SELECT array_to_string(list_transform(
    list_value(*COLUMNS(* EXCLUDE (_source_file, _loaded_at, _load_seq))),
    lambda value: concat('"', regexp_replace(regexp_replace(value, '["\\]', '\\\0', 'g'), '[\r\n]', ' ', 'g'), '"')
), '|') AS line_text, count(*) AS copies
FROM raw_vaccinations
GROUP BY ALL
