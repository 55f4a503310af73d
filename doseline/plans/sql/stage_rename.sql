SELECT * RENAME (
    person_dob AS person_dob_raw, date_and_time AS date_and_time_raw, recorded_date AS recorded_date_raw,
    primary_source AS primary_source_raw, dose_sequence AS dose_sequence_raw, expiry_date AS expiry_date_raw,
    dose_amount AS dose_amount_raw
)
FROM raw_vaccinations
