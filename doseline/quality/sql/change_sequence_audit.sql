-- uses: validate_status
SELECT unique_id, new_count, update_count, delete_count,
    new_count = 0 AS no_new_record,
    new_count > 0 AND actions[1] <> 'new' AS change_before_new,
    new_count + update_count > 0 AND actions[-1] = 'delete' AS deleted_but_kept,
    issuers > 1 AS several_issuers
FROM (
    SELECT unique_id, list(action_flag ORDER BY _loaded_at, _source_file, _load_seq) AS actions,
        count(*) FILTER (action_flag = 'new') AS new_count,
        count(*) FILTER (action_flag = 'update') AS update_count,
        count(*) FILTER (action_flag = 'delete') AS delete_count,
        count(DISTINCT unique_id_uri) FILTER (trim(unique_id_uri, ' ') <> '') AS issuers
    FROM (SELECT DISTINCT * FROM validate_status WHERE validation_status = 'valid' AND action_flag IS NOT NULL)
    GROUP BY unique_id
)
WHERE no_new_record OR change_before_new OR deleted_but_kept OR several_issuers
