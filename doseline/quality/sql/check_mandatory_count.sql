SELECT count(*) AS null_mandatory_count, count(*) = 0 AS passed
FROM raw_vaccinations
WHERE list_contains([coalesce(trim(value, ' '), '') FOR value IN [
    nhs_number, person_forename, person_surname, person_dob, person_gender_code, person_postcode, date_and_time,
    site_code, unique_id, action_flag, recorded_date, primary_source, vaccination_procedure_code, location_code
]], '')
