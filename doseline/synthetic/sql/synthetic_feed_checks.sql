-- uses: dq_suite
-- Given well-formed codes and pools, only the records of a vaccine type without procedures break any check.
SELECT *, failures = 0 AS passed
FROM (
    SELECT table_name, check_name, column_name,
        CASE
            WHEN check_name = 'field_rule' AND column_name = 'vaccination_procedure_code' THEN without_procedure
            WHEN check_name = 'dq_blank_mandatory' THEN without_procedure
            WHEN check_name = 'dq_parsed_scorecard' THEN least(without_procedure, 1)
            ELSE 0
        END::BIGINT AS failures
    FROM (
        SELECT *, (
            SELECT coalesce(sum(greatest(coalesce(num_records, 200), 0)), 0)
            FROM feed_requests JOIN vaccine_types USING (vaccine_type)
            WHERE len(procedure_list) = 0
        ) AS without_procedure
        FROM dq_suite
    )
)
