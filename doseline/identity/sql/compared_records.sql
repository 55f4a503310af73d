-- uses: validate_status
SELECT DISTINCT _source_file, _loaded_at, _load_seq, nhs_number, action_flag, validation_status,
    nullif(lower(trim(person_forename, ' ')), '') AS forename, nullif(lower(trim(person_surname, ' ')), '') AS surname,
    person_dob, nullif(regexp_replace(upper(person_postcode), '[ \t]', '', 'g'), '') AS postcode
FROM validate_status
