-- uses: dedup_events
SELECT DISTINCT ON (nhs_number)
    nhs_number, person_forename, person_surname, person_dob, person_gender_code, person_postcode
FROM dedup_events
ORDER BY _loaded_at DESC, _source_file DESC, _load_seq DESC
