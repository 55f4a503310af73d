SELECT * RENAME (date_and_time AS vaccination_datetime)
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(person_dob, '\d{8}') AND person_dob >= '0001'
            THEN try_strptime(person_dob, '%Y%m%d')::DATE END AS person_dob,
        CASE WHEN regexp_full_match(recorded_date, '\d{8}') AND recorded_date >= '0001'
            THEN try_strptime(recorded_date, '%Y%m%d')::DATE END AS recorded_date,
        CASE WHEN regexp_full_match(expiry_date, '\d{8}') AND expiry_date >= '0001'
            THEN try_strptime(expiry_date, '%Y%m%d')::DATE END AS expiry_date,
        CASE
            WHEN date_and_time < '0001' THEN NULL
            WHEN regexp_full_match(date_and_time[:15], '\d{8}T([01]\d|2[0-3])[0-5]\d[0-5]\d')
                THEN try_strptime(date_and_time[:15], '%Y%m%dT%H%M%S')
            WHEN regexp_full_match(date_and_time, '\d{8}') THEN try_strptime(date_and_time, '%Y%m%d')
        END AS date_and_time,
        lower(action_flag) AS action_flag,
        upper(primary_source) = 'TRUE' AS primary_source,
        TRY_CAST(regexp_extract(dose_sequence, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER) AS dose_sequence,
        TRY_CAST(
            regexp_extract(dose_amount, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE
        ) AS dose_amount
    )
    FROM raw_vaccinations
)
