-- uses: stage_rename
FROM (
    SELECT _source_file, 'action_flag', action_flag, 'ACTION_FLAG must be new, update, or delete'
    FROM stage_rename WHERE NOT regexp_full_match(lower(action_flag), ' *(new|update|delete) *')
    UNION ALL
    SELECT _source_file, 'primary_source_raw', primary_source_raw,
        'PRIMARY_SOURCE must be TRUE or FALSE (case-sensitive)'
    FROM stage_rename WHERE NOT regexp_full_match(primary_source_raw, 'TRUE|FALSE')
    UNION ALL
    SELECT _source_file, 'dose_sequence_raw', dose_sequence_raw, 'DOSE_SEQUENCE must be 1-9'
    FROM stage_rename WHERE NOT regexp_full_match(dose_sequence_raw, '[1-9]')
    UNION ALL
    SELECT _source_file, 'dose_amount_raw', dose_amount_raw, 'DOSE_AMOUNT must be a valid decimal number'
    FROM stage_rename WHERE NOT regexp_full_match(dose_amount_raw, ' *|\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
    UNION ALL
    SELECT _source_file, 'vaccination_procedure_code', vaccination_procedure_code,
        'VACCINATION_PROCEDURE_CODE must be numeric SNOMED code'
    FROM stage_rename WHERE NOT regexp_full_match(vaccination_procedure_code, '\d+')
    UNION ALL
    SELECT _source_file, 'site_code_type_uri', site_code_type_uri, 'SITE_CODE_TYPE_URI should be NHS ODS URI'
    FROM stage_rename WHERE NOT starts_with(site_code_type_uri, 'https://directory.example/Id/organization-code')
) AS violations (_source_file, column_name, field_value, violation)
