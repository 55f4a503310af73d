-- uses: compared_records, number_outcomes
WITH usable AS (SELECT nhs_number FROM number_outcomes WHERE outcome = 'valid' AND nhs_number <> '9999999999')
SELECT lost._source_file, lost._loaded_at, lost._load_seq, lost.nhs_number,
    count(DISTINCT known.nhs_number) AS candidates, if(candidates = 1, min(known.nhs_number), NULL) AS traced_number
FROM (FROM compared_records ANTI JOIN usable USING (nhs_number)) AS lost
LEFT JOIN (FROM compared_records SEMI JOIN usable USING (nhs_number)) AS known
    USING (forename, surname, person_dob, postcode)
GROUP BY 1, 2, 3, 4
