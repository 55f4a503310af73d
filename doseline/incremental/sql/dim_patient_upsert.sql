-- uses: dim_patient, latest_patient, latest_patient_over_raw_with_archive
SELECT (SELECT count(*) FROM dim_patient) + row_number() OVER (ORDER BY nhs_number) AS patient_id, *,
    true AS _is_current, 'inserted' AS change_type
FROM latest_patient_over_raw_with_archive ANTI JOIN dim_patient USING (nhs_number)
UNION ALL
SELECT * REPLACE (false AS _is_current), 'retired'
FROM dim_patient ANTI JOIN latest_patient_over_raw_with_archive USING (nhs_number)
UNION ALL
SELECT patient_id, later.*, true, if(later IS DISTINCT FROM earlier, 'updated', 'unchanged')
FROM latest_patient_over_raw_with_archive AS later
JOIN latest_patient AS earlier USING (nhs_number)
JOIN dim_patient USING (nhs_number)
