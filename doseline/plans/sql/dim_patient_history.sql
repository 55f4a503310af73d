-- uses: dedup_events
SELECT nhs_number, row_number() OVER loads AS version_no,
    person_forename, person_surname, person_dob, person_gender_code, person_postcode,
    _loaded_at AS _valid_from, lead(_loaded_at) OVER loads AS _valid_to, _valid_to IS NULL AS _is_current
FROM (
    SELECT *, [person_forename, person_surname, person_dob::VARCHAR, person_gender_code, person_postcode] AS person
    FROM dedup_events
    QUALIFY person IS DISTINCT FROM
        lag(person) OVER (PARTITION BY nhs_number ORDER BY _loaded_at, _source_file, _load_seq)
)
WINDOW loads AS (PARTITION BY nhs_number ORDER BY _loaded_at, _source_file, _load_seq)
