-- uses: dated_events
SELECT site_code, vaccination_date, count(*) AS event_count, count(DISTINCT nhs_number) AS unique_patients
FROM dated_events
GROUP BY ALL
