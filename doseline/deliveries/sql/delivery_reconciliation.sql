-- uses: message_outcomes
SELECT *,
    CASE
        WHEN messages = 0 THEN 'not_logged'
        WHEN archived_messages = 0 THEN 'not_archived'
        WHEN loads = 0 THEN 'no_rows'
        WHEN loads > archived_messages OR replayed_rows > 0 THEN 'loaded_again'
        ELSE 'ok'
    END AS finding
FROM (
    SELECT file_name, count(outcome) AS messages, count(*) FILTER (outcome = 'archived') AS archived_messages,
        count(DISTINCT _loaded_at) AS loads, count(whole_row) AS row_count,
        count(whole_row) - count(DISTINCT whole_row) AS replayed_rows
    FROM (
        SELECT filename AS file_name, outcome FROM message_outcomes
        UNION ALL BY NAME
        SELECT _source_file AS file_name, _loaded_at, to_json(raw_vaccinations) AS whole_row FROM raw_vaccinations
    )
    GROUP BY file_name
)
