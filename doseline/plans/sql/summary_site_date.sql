-- uses: dated_events
SELECT site_code, site_code_type_uri, location_code, location_code_type_uri, vaccination_date,
    vaccination_procedure_code, dose_sequence, count(*) AS event_count, count(DISTINCT nhs_number) AS unique_patients
FROM dated_events
GROUP BY ALL
