-- uses: latest_patient
SELECT row_number() OVER (ORDER BY nhs_number) AS patient_id, *, true AS _is_current FROM latest_patient
