-- uses: stage_rename, fact_events, dim_patient, dim_site, dim_vaccine, vaccination_summary
FROM (VALUES
    ('staging', 'stg_vaccinations', (SELECT count(*) FROM stage_rename)),
    ('intermediate', 'int_vaccinations_parsed', (SELECT count(*) FROM parse_types)),
    ('intermediate', 'int_vaccinations_validated', (SELECT count(*) FROM validate_status)),
    ('intermediate', 'int_vaccinations_deduplicated', (SELECT count(*) FROM dedup_events)),
    ('marts', 'fct_vaccination_events', (SELECT count(*) FROM fact_events)),
    ('marts', 'dim_patient', (SELECT count(*) FROM dim_patient)),
    ('marts', 'dim_site', (SELECT count(*) FROM dim_site)),
    ('marts', 'dim_vaccine', (SELECT count(*) FROM dim_vaccine)),
    ('marts', 'mart_vaccination_summary', (SELECT count(*) FROM vaccination_summary))
) AS sizes (schema_name, table_name, row_count)
