-- uses: stage_rename
FROM (
    SELECT _source_file, 'nhs_number', nhs_number, 'NHS number must be 10 digits'
    FROM stage_rename WHERE NOT regexp_full_match(nhs_number, '\d{10}')
    UNION ALL
    SELECT _source_file, 'person_gender_code', person_gender_code, 'PERSON_GENDER_CODE must be 0, 1, 2, or 9'
    FROM stage_rename WHERE NOT regexp_full_match(person_gender_code, '[0129]')
    UNION ALL
    SELECT _source_file, 'person_postcode', person_postcode, 'PERSON_POSTCODE must match UK postcode format'
    FROM stage_rename WHERE NOT regexp_full_match(person_postcode, '[A-Z]{1,2}[0-9][0-9A-Z]? [0-9][A-Z]{2}')
) AS violations (_source_file, column_name, field_value, violation)
