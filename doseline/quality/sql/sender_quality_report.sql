-- uses: validate_status
SELECT sender, load_month, count(DISTINCT _source_file) AS file_count, count(*) AS record_count,
    count(*) FILTER (validation_status <> 'valid') AS rejected_count, rejected_count / record_count AS rejected_share,
    first(validation_status ORDER BY alike DESC, validation_status) FILTER (validation_status <> 'valid') AS top_reason
FROM (
    SELECT *, count(*) OVER (PARTITION BY sender, load_month, validation_status) AS alike
    FROM (
        SELECT *, string_split(_source_file, '_')[4] AS sender, date_trunc('month', _loaded_at)::DATE AS load_month
        FROM validate_status
    )
)
GROUP BY sender, load_month
