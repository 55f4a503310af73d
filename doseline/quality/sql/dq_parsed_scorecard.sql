-- uses: parse_types
FROM (
    SELECT
        count(*) FILTER (length(nhs_number) <> 10) AS "NHS number not 10 digits",
        count(*) FILTER (person_dob IS NULL) AS "DOB not YYYYMMDD (parse failed)",
        count(*) FILTER (NOT regexp_full_match(vaccination_procedure_code, '\d+'))
            AS "Invalid vaccine procedure code (not numeric)",
        count(*) FILTER (dose_sequence NOT BETWEEN 1 AND 9) AS "Dose sequence out of range (1-9)",
        count(*) FILTER (primary_source AND coalesce(trim(site_code, ' '), '') = '')
            AS "Site code empty for primary source"
    FROM parse_types
) UNPIVOT (failure_count FOR validation_rule IN (*))
WHERE failure_count > 0
