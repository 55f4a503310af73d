-- uses: parse_types
SELECT *,
    CASE
        WHEN coalesce(trim(nhs_number, ' '), '') = '' THEN 'missing_mandatory'
        WHEN length(nhs_number) <> 10 THEN 'invalid_nhs_number_length'
        WHEN coalesce(trim(person_forename, ' '), '') = '' THEN 'missing_mandatory'
        WHEN coalesce(trim(person_surname, ' '), '') = '' THEN 'missing_mandatory'
        WHEN person_dob IS NULL THEN 'invalid_dob'
        WHEN person_gender_code NOT IN ('0', '1', '2', '9') THEN 'invalid_gender_code'
        WHEN coalesce(trim(person_postcode, ' '), '') = '' THEN 'missing_mandatory'
        WHEN vaccination_datetime IS NULL THEN 'invalid_datetime'
        WHEN coalesce(trim(site_code, ' '), '') = '' THEN 'missing_mandatory'
        WHEN coalesce(trim(unique_id, ' '), '') = '' THEN 'missing_mandatory'
        WHEN action_flag NOT IN ('new', 'update', 'delete') THEN 'invalid_action_flag'
        WHEN primary_source IS NULL THEN 'invalid_primary_source'
        WHEN coalesce(trim(vaccination_procedure_code, ' '), '') = '' THEN 'missing_mandatory'
        WHEN dose_sequence IS NULL THEN 'invalid_dose_sequence'
        WHEN coalesce(trim(location_code, ' '), '') = '' THEN 'missing_mandatory'
        ELSE 'valid'
    END AS validation_status
FROM parse_types
