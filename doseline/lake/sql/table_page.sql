-- uses: fact_events
SELECT row_no, total_rows, shown.* REPLACE (
    typed.primary_source AS primary_source, typed.dose_sequence AS dose_sequence, typed.dose_amount AS dose_amount,
    typed._is_current AS _is_current,
    replace(strftime(typed._loaded_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS _loaded_at
)
FROM (
    SELECT *, row_number() OVER (ORDER BY vaccination_event_id) AS row_no, count(*) OVER () AS total_rows
    FROM fact_events
    ORDER BY vaccination_event_id
) AS typed
POSITIONAL JOIN (SELECT left(COLUMNS(*)::VARCHAR, 200) FROM (FROM fact_events ORDER BY vaccination_event_id)) AS shown
WHERE row_no BETWEEN 101 AND 300
