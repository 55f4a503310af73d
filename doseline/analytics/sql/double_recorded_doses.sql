-- uses: dated_events
SELECT unique_id, nhs_number, vaccination_date, vaccination_procedure_code,
    first(unique_id) OVER dose AS kept_id, site_code = first(site_code) OVER dose AS same_site
FROM dated_events
WHERE nhs_number <> '9999999999'
WINDOW dose AS (
    PARTITION BY nhs_number, vaccination_date, vaccination_procedure_code
    ORDER BY primary_source DESC, vaccination_datetime, unique_id
)
QUALIFY row_number() OVER dose > 1
