-- uses: dated_events
SELECT unique_id, vaccine_type, expected.code AS expected_procedure_code, expected.term AS expected_procedure_term,
    expected_indication_code,
    coalesce(vaccination_procedure_code = expected.code, false) AS procedure_ok,
    coalesce(indication_code = expected_indication_code, false) AS indication_ok,
    coalesce(list_contains([entry.code FOR entry IN product_list], vaccine_product_code), false) AS product_ok,
    coalesce(list_contains([entry.code FOR entry IN route_list], route_of_vaccination_code), false) AS route_ok
FROM (
    SELECT e.*, product_list, route_list, t.indication_code AS expected_indication_code,
        CASE WHEN dose_sequence > 0 THEN procedure_list[least(dose_sequence, len(procedure_list))] END AS expected
    FROM dated_events AS e
    LEFT JOIN vaccine_types AS t USING (vaccine_type)
)
