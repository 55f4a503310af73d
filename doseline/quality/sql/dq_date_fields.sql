-- uses: stage_rename
FROM (
    SELECT _source_file, 'person_dob_raw', person_dob_raw, 'PERSON_DOB must be YYYYMMDD format'
    FROM stage_rename WHERE NOT regexp_full_match(person_dob_raw, '\d{4}(0[1-9]|1[0-2])(0[1-9]|[12]\d|3[01])')
    UNION ALL
    SELECT _source_file, 'recorded_date_raw', recorded_date_raw, 'RECORDED_DATE must be YYYYMMDD format'
    FROM stage_rename WHERE NOT regexp_full_match(recorded_date_raw, '\d{4}(0[1-9]|1[0-2])(0[1-9]|[12]\d|3[01])')
    UNION ALL
    SELECT _source_file, 'expiry_date_raw', expiry_date_raw, 'EXPIRY_DATE must be YYYYMMDD format'
    FROM stage_rename WHERE NOT regexp_full_match(expiry_date_raw, ' *|\d{4}(0[1-9]|1[0-2])(0[1-9]|[12]\d|3[01])')
    UNION ALL
    SELECT _source_file, 'date_and_time_raw', date_and_time_raw, 'DATE_AND_TIME must be YYYYMMDDThhmmsszz format'
    FROM stage_rename WHERE NOT regexp_full_match(date_and_time_raw, '\d{4}(0[1-9]|1[0-2])(0[1-9]|[12]\d|3[01])T\d{8}')
) AS violations (_source_file, column_name, field_value, violation)
