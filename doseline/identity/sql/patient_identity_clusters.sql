-- uses: compared_records
WITH RECURSIVE identities AS (
    SELECT DISTINCT nhs_number, forename, surname, person_dob, coalesce(postcode, '') AS postcode
    FROM compared_records
    WHERE validation_status = 'valid' AND action_flag IN ('new', 'update')
        AND regexp_full_match(nhs_number, '\d{10}') AND nhs_number <> '9999999999'
), links AS (
    SELECT DISTINCT a.nhs_number, b.nhs_number AS other
    FROM identities AS a JOIN identities AS b USING (forename, surname, person_dob, postcode)
), reach AS (
    FROM links
    UNION
    SELECT reach.nhs_number, links.other FROM reach JOIN links ON links.nhs_number = reach.other
)
SELECT nhs_number, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY nhs_number
