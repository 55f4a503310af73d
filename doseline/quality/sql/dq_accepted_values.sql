-- uses: stage_rename, fact_events, vaccination_summary
SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_vaccinations', 'person_gender_code', person_gender_code
    FROM stage_rename WHERE person_gender_code NOT IN ('0', '1', '2', '9')
    UNION ALL
    SELECT 'stg_vaccinations', 'action_flag', action_flag
    FROM stage_rename WHERE action_flag NOT IN ('new', 'update', 'delete')
    UNION ALL
    SELECT 'stg_vaccinations', 'primary_source_raw', primary_source_raw
    FROM stage_rename WHERE primary_source_raw NOT IN ('TRUE', 'FALSE')
    UNION ALL
    SELECT 'int_vaccinations_parsed', 'action_flag', action_flag
    FROM parse_types WHERE action_flag NOT IN ('new', 'update', 'delete')
    UNION ALL
    SELECT 'int_vaccinations_deduplicated', 'validation_status', validation_status
    FROM dedup_events WHERE validation_status NOT IN ('valid')
    UNION ALL
    SELECT 'int_vaccinations_deduplicated', 'action_flag', action_flag
    FROM dedup_events WHERE action_flag NOT IN ('new', 'update')
    UNION ALL
    SELECT 'fct_vaccination_events', 'action_flag', action_flag
    FROM fact_events WHERE action_flag NOT IN ('new', 'update')
    UNION ALL
    SELECT 'mart_vaccination_summary', 'summary_type', summary_type
    FROM vaccination_summary WHERE summary_type NOT IN ('site_date', 'vaccine_type')
) AS cells (table_name, column_name, field_value)
GROUP BY ALL
