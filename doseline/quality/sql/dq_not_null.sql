-- uses: stage_rename, fact_events, dim_patient, dim_site, dim_vaccine, vaccination_summary
SELECT 'stg_vaccinations' AS table_name, * FROM (
    SELECT count(*) - count(COLUMNS([
        'nhs_number', 'person_forename', 'person_surname', 'person_dob_raw', 'person_gender_code',
        'person_postcode', 'date_and_time_raw', 'site_code', 'unique_id', 'action_flag', 'primary_source_raw',
        'vaccination_procedure_code', 'location_code'
    ])) FROM stage_rename
) UNPIVOT (failures FOR column_name IN (*))
UNION ALL
SELECT 'int_vaccinations_parsed' AS table_name, * FROM (
    SELECT count(*) - count(COLUMNS([
        'nhs_number', 'person_dob', 'vaccination_datetime', 'recorded_date', 'primary_source'
    ])) FROM parse_types
) UNPIVOT (failures FOR column_name IN (*))
UNION ALL
SELECT 'int_vaccinations_validated' AS table_name, * FROM (
    SELECT count(*) - count(COLUMNS([
        'validation_status', 'nhs_number', 'unique_id'
    ])) FROM validate_status
) UNPIVOT (failures FOR column_name IN (*))
UNION ALL
SELECT 'int_vaccinations_deduplicated' AS table_name, * FROM (
    SELECT count(*) - count(COLUMNS([
        'unique_id'
    ])) FROM dedup_events
) UNPIVOT (failures FOR column_name IN (*))
UNION ALL
SELECT 'fct_vaccination_events' AS table_name, * FROM (
    SELECT count(*) - count(COLUMNS([
        'vaccination_event_id', 'nhs_number', 'site_code', 'vaccination_datetime', 'primary_source'
    ])) FROM fact_events
) UNPIVOT (failures FOR column_name IN (*))
UNION ALL
SELECT 'dim_patient' AS table_name, * FROM (
    SELECT count(*) - count(COLUMNS([
        'patient_id', 'nhs_number'
    ])) FROM dim_patient
) UNPIVOT (failures FOR column_name IN (*))
UNION ALL
SELECT 'dim_site' AS table_name, * FROM (
    SELECT count(*) - count(COLUMNS([
        'site_id', 'site_code'
    ])) FROM dim_site
) UNPIVOT (failures FOR column_name IN (*))
UNION ALL
SELECT 'dim_vaccine' AS table_name, * FROM (
    SELECT count(*) - count(COLUMNS([
        'vaccine_id', 'vaccine_product_code'
    ])) FROM dim_vaccine
) UNPIVOT (failures FOR column_name IN (*))
UNION ALL
SELECT 'mart_vaccination_summary' AS table_name, * FROM (
    SELECT count(*) - count(COLUMNS([
        'summary_type', 'event_count', 'unique_patients'
    ])) FROM vaccination_summary
) UNPIVOT (failures FOR column_name IN (*))
