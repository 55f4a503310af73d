SELECT
    vaccine_type || '_Vaccinations_v5_' || coalesce(org_code, 'ABC123')
        || strftime(requested_at, '_%Y%m%dT%H%M%S00.csv') AS file_name,
    vaccine_type, sum(greatest(coalesce(num_records, 200), 0))::BIGINT AS record_count
FROM feed_requests
SEMI JOIN vaccine_types USING (vaccine_type)
GROUP BY ALL
