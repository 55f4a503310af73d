SELECT nhs_number,
    CASE
        WHEN NOT coalesce(regexp_full_match(nhs_number, '\d{10}'), false) THEN 'malformed'
        WHEN remainder = 10 THEN 'unusable_stem'
        WHEN (remainder % 11)::VARCHAR = nhs_number[10] THEN 'valid'
        ELSE 'wrong_digit'
    END AS outcome
FROM (
    SELECT nhs_number,
        11 - list_sum([TRY_CAST(nhs_number[place] AS INTEGER) * (11 - place) FOR place IN range(1, 10)]) % 11
            AS remainder
    FROM raw_vaccinations
)
