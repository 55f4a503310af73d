-- uses: summary_site_date, summary_vaccine_type
SELECT summary_type, site_code, site_code_type_uri, location_code, location_code_type_uri, vaccination_date,
    vaccination_procedure_code, vaccine_product_code, vaccine_manufacturer, dose_sequence,
    event_count, unique_patients, unique_sites, true AS _is_current
FROM (
    SELECT 'site_date' AS summary_type, * FROM summary_site_date
    UNION ALL BY NAME
    SELECT 'vaccine_type' AS summary_type, * FROM summary_vaccine_type
)
