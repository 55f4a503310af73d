-- uses: dated_events
SELECT vaccination_procedure_code, vaccination_procedure_term, vaccine_product_code, vaccine_product_term,
    vaccine_manufacturer, dose_sequence, vaccination_date,
    count(*) AS event_count, count(DISTINCT nhs_number) AS unique_patients, count(DISTINCT site_code) AS unique_sites
FROM dated_events
GROUP BY ALL
