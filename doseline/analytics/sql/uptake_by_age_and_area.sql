-- uses: dated_events, latest_patient
SELECT vaccine_type,
    if(regexp_full_match(postcode, '[A-Z]{1,2}[0-9][0-9A-Z]?[0-9][A-Z]{2}'), postcode[:-4], 'unknown') AS district,
    if(person_dob > vaccination_date, -1, least(years // 10 * 10, 90))::INTEGER AS age_band,
    count(*) AS event_count, count(DISTINCT nhs_number) AS unique_patients
FROM (
    SELECT nhs_number, vaccine_type, vaccination_date, p.person_dob,
        regexp_replace(upper(p.person_postcode), '[ \t]', '', 'g') AS postcode,
        year(vaccination_date) - year(p.person_dob)
            - (strftime(vaccination_date, '%m%d') < strftime(p.person_dob, '%m%d'))::INTEGER AS years
    FROM dated_events
    JOIN latest_patient AS p USING (nhs_number)
)
GROUP BY ALL
