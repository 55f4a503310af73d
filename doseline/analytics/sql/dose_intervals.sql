-- uses: dated_events
SELECT unique_id, nhs_number, vaccine_type, dose_sequence,
    lag(unique_id) OVER course AS previous_id, lag(dose_sequence) OVER course AS previous_dose,
    (vaccination_date - lag(vaccination_date) OVER course)::INTEGER AS days_between,
    dose_sequence = previous_dose::BIGINT + 1 AS in_sequence
FROM dated_events
WHERE nhs_number <> '9999999999'
WINDOW course AS (PARTITION BY nhs_number, vaccine_type ORDER BY vaccination_datetime, unique_id)
QUALIFY previous_id IS NOT NULL
