-- uses: validate_status
SELECT raw_vaccinations.*, validation_status,
    concat_ws(',', [rule FOR rule IN range(1, 16) IF fires[rule]]) AS failed_rules
FROM raw_vaccinations
JOIN (
    SELECT DISTINCT _source_file, _loaded_at, _load_seq, validation_status, [
        coalesce(trim(nhs_number, ' '), '') = '',
        length(nhs_number) <> 10,
        coalesce(trim(person_forename, ' '), '') = '',
        coalesce(trim(person_surname, ' '), '') = '',
        person_dob IS NULL,
        person_gender_code NOT IN ('0', '1', '2', '9'),
        coalesce(trim(person_postcode, ' '), '') = '',
        vaccination_datetime IS NULL,
        coalesce(trim(site_code, ' '), '') = '',
        coalesce(trim(unique_id, ' '), '') = '',
        action_flag NOT IN ('new', 'update', 'delete'),
        primary_source IS NULL,
        coalesce(trim(vaccination_procedure_code, ' '), '') = '',
        dose_sequence IS NULL,
        coalesce(trim(location_code, ' '), '') = ''
    ] AS fires
    FROM validate_status
    WHERE validation_status <> 'valid'
) USING (_source_file, _loaded_at, _load_seq)
