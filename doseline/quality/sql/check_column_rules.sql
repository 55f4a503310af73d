FROM (
    SELECT 'id_length', 'nhs_number', * FROM raw_vaccinations
    WHERE NOT regexp_full_match(nhs_number, '\d{10}')
    UNION ALL
    SELECT 'date_shape', 'person_dob', * FROM raw_vaccinations
    WHERE NOT regexp_full_match(person_dob, '\d{8}')
    UNION ALL
    SELECT 'date_shape', 'recorded_date', * FROM raw_vaccinations
    WHERE NOT regexp_full_match(recorded_date, '\d{8}')
    UNION ALL
    SELECT 'date_shape', 'expiry_date', * FROM raw_vaccinations
    WHERE NOT regexp_full_match(expiry_date, '\d{8}')
    UNION ALL
    SELECT 'datetime_shape', 'date_and_time', * FROM raw_vaccinations
    WHERE NOT regexp_full_match(date_and_time, '\d{8}T\d{6,8}')
    UNION ALL
    SELECT 'numeric_code', 'vaccination_procedure_code', * FROM raw_vaccinations
    WHERE NOT regexp_full_match(vaccination_procedure_code, '\d+')
    UNION ALL
    SELECT 'numeric_code', 'vaccine_product_code', * FROM raw_vaccinations
    WHERE NOT regexp_full_match(vaccine_product_code, '\d+')
    UNION ALL
    SELECT 'action_flag', 'action_flag', * FROM raw_vaccinations
    WHERE NOT regexp_full_match(lower(action_flag), 'new|update|delete')
    UNION ALL
    SELECT 'boolean_text', 'primary_source', * FROM raw_vaccinations
    WHERE NOT regexp_full_match(upper(primary_source), 'TRUE|FALSE')
    UNION ALL
    SELECT 'gender', 'person_gender_code', * FROM raw_vaccinations
    WHERE NOT regexp_full_match(person_gender_code, '[0129]')
    UNION ALL
    SELECT 'postcode', 'person_postcode', * FROM raw_vaccinations
    WHERE NOT regexp_full_match(person_postcode, '[A-Z]{1,2}[0-9][0-9A-Z]?[\s\v][0-9][A-Z]{2}')
) AS violations (check_name, column_name)
