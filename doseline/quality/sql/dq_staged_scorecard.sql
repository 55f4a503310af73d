-- uses: stage_rename
FROM (
    SELECT
        count(*) FILTER (NOT regexp_full_match(nhs_number, '\d{10}')) AS "NHS number length",
        count(*) FILTER (NOT regexp_full_match(person_gender_code, '[0129]')) AS "Gender code values",
        count(*) FILTER (NOT regexp_full_match(lower(action_flag), 'new|update|delete')) AS "Action flag values",
        count(*) FILTER (NOT regexp_full_match(upper(primary_source_raw), 'TRUE|FALSE')) AS "Primary source values",
        count(*) FILTER (list_contains([coalesce(trim(value, ' '), '') FOR value IN [
            nhs_number, person_forename, person_surname, person_dob_raw, date_and_time_raw, site_code, unique_id,
            action_flag
        ]], '')) AS "Missing mandatory fields"
    FROM stage_rename
) UNPIVOT (failure_count FOR check_name IN (*))
WHERE failure_count > 0
