-- uses: stage_rename
FROM stage_rename WHERE NOT regexp_full_match(lower(action_flag), 'new|update|delete')
