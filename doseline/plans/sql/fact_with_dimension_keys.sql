-- uses: dated_events, dim_patient, dim_site, dim_vaccine
SELECT unique_id AS vaccination_event_id, patient_id, site_id, vaccine_id,
    vaccination_date, vaccination_procedure_code, dose_sequence, dose_amount
FROM dated_events AS e
JOIN dim_patient USING (nhs_number)
JOIN dim_site AS s
    ON [e.site_code, e.site_code_type_uri, e.location_code, e.location_code_type_uri]
    IS NOT DISTINCT FROM [s.site_code, s.site_code_type_uri, s.location_code, s.location_code_type_uri]
LEFT JOIN dim_vaccine AS v
    ON [e.vaccine_product_code, e.vaccine_product_term, e.vaccine_manufacturer, e.dose_unit_code, e.dose_unit_term]
    IS NOT DISTINCT FROM
    [v.vaccine_product_code, v.vaccine_product_term, v.vaccine_manufacturer, v.dose_unit_code, v.dose_unit_term]
