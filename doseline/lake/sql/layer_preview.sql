-- uses: stage_rename, fact_events
SELECT layer, row_no::INTEGER AS row_no, column_name, left(cell_text, 50) AS cell_text
FROM (
    FROM (
        SELECT 'staging' AS layer, row_number() OVER (ORDER BY s._loaded_at, _source_file, _load_seq) AS row_no,
            _source_file, replace(strftime(s._loaded_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS _loaded_at,
            nhs_number, person_forename, person_surname, person_dob_raw, person_gender_code, person_postcode
        FROM stage_rename AS s
    ) UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (COLUMNS(* EXCLUDE (layer, row_no))))
    UNION ALL
    FROM (
        SELECT 'marts' AS layer, row_number() OVER (ORDER BY vaccination_event_id) AS row_no, vaccination_event_id,
            nhs_number, person_forename, person_surname, person_dob::VARCHAR AS person_dob, person_gender_code,
            person_postcode, vaccination_datetime::VARCHAR AS vaccination_datetime
        FROM fact_events
    ) UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (COLUMNS(* EXCLUDE (layer, row_no))))
)
WHERE row_no <= 5
