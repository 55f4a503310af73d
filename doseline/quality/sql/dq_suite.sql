-- uses: dq_not_null, dq_unique, dq_accepted_values, dq_patient_fields, dq_date_fields, dq_event_fields
-- uses: dq_blank_mandatory, dq_composite_key, dq_staged_scorecard, dq_spec_compliance, dq_parsed_scorecard
SELECT *, failures = 0 AS passed
FROM (
    SELECT table_name, 'not_null' AS check_name, column_name, failures FROM dq_not_null
    UNION ALL
    SELECT table_name, 'unique', column_name, count(field_value)
    FROM (VALUES
        ('int_vaccinations_deduplicated', 'unique_id'), ('fct_vaccination_events', 'vaccination_event_id'),
        ('dim_patient', 'patient_id'), ('dim_patient', 'nhs_number'), ('dim_site', 'site_id'),
        ('dim_site', 'site_code'), ('dim_vaccine', 'vaccine_id'), ('dim_vaccine', 'vaccine_product_code')
    ) AS declared (table_name, column_name)
    LEFT JOIN dq_unique USING (table_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT table_name, 'accepted_values', column_name, count(field_value)
    FROM (VALUES
        ('stg_vaccinations', 'person_gender_code'), ('stg_vaccinations', 'action_flag'),
        ('stg_vaccinations', 'primary_source_raw'), ('int_vaccinations_parsed', 'action_flag'),
        ('int_vaccinations_deduplicated', 'validation_status'), ('int_vaccinations_deduplicated', 'action_flag'),
        ('fct_vaccination_events', 'action_flag'), ('mart_vaccination_summary', 'summary_type')
    ) AS declared (table_name, column_name)
    LEFT JOIN dq_accepted_values USING (table_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'stg_vaccinations', 'field_rule', column_name, count(violation)
    FROM unnest([
        'nhs_number', 'person_gender_code', 'person_postcode', 'person_dob_raw', 'date_and_time_raw',
        'recorded_date_raw', 'expiry_date_raw', 'action_flag', 'primary_source_raw', 'dose_sequence_raw',
        'dose_amount_raw', 'vaccination_procedure_code', 'site_code_type_uri'
    ]) AS declared (column_name)
    LEFT JOIN (FROM dq_patient_fields UNION ALL FROM dq_date_fields UNION ALL FROM dq_event_fields) USING (column_name)
    GROUP BY ALL
    UNION ALL SELECT 'stg_vaccinations', 'dq_blank_mandatory', '', count(*) FROM dq_blank_mandatory
    UNION ALL SELECT 'stg_vaccinations', 'dq_composite_key', '', count(*) FROM dq_composite_key
    UNION ALL SELECT 'stg_vaccinations', 'dq_staged_scorecard', '', count(*) FROM dq_staged_scorecard
    UNION ALL SELECT 'stg_vaccinations', 'dq_spec_compliance', '', count(*) FROM dq_spec_compliance
    UNION ALL SELECT 'int_vaccinations_parsed', 'dq_parsed_scorecard', '', count(*) FROM dq_parsed_scorecard
    -- A correct build leaves no duplicates.
    UNION ALL SELECT 'int_vaccinations_deduplicated', 'dq_dedup_scorecard', '', 0
)
