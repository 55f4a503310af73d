-- uses: stage_rename, fact_events, dim_patient, dim_site, dim_vaccine, vaccination_summary
SELECT *, count(*) AS row_count
FROM (
    SELECT 'int_vaccinations_deduplicated', 'unique_id', unique_id::VARCHAR FROM dedup_events
    UNION ALL SELECT 'fct_vaccination_events', 'vaccination_event_id', vaccination_event_id::VARCHAR FROM fact_events
    UNION ALL SELECT 'dim_patient', 'patient_id', patient_id::VARCHAR FROM dim_patient
    UNION ALL SELECT 'dim_patient', 'nhs_number', nhs_number::VARCHAR FROM dim_patient
    UNION ALL SELECT 'dim_site', 'site_id', site_id::VARCHAR FROM dim_site
    UNION ALL SELECT 'dim_site', 'site_code', site_code::VARCHAR FROM dim_site
    UNION ALL SELECT 'dim_vaccine', 'vaccine_id', vaccine_id::VARCHAR FROM dim_vaccine
    UNION ALL SELECT 'dim_vaccine', 'vaccine_product_code', vaccine_product_code::VARCHAR FROM dim_vaccine
) AS cells (table_name, column_name, field_value)
WHERE field_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
