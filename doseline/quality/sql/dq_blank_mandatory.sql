-- uses: stage_rename
FROM (
    SELECT _source_file,
        nhs_number, person_forename, person_surname, person_dob_raw, person_gender_code, person_postcode,
        date_and_time_raw, site_code, unique_id, unique_id_uri, action_flag, recorded_date_raw, primary_source_raw,
        vaccination_procedure_code, location_code, location_code_type_uri
    FROM stage_rename
)
WHERE list_contains([trim(value, ' ') FOR value IN list_value(*COLUMNS(* EXCLUDE _source_file))], '')
