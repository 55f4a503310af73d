-- uses: dated_events
SELECT ['site', 'month', 'type', 'all'][bit_count(grouping(vaccine_type, vaccination_month, site_code)) + 1] AS grain,
    vaccine_type, vaccination_month, site_code,
    count(*) AS event_count, count(DISTINCT nhs_number) AS unique_patients, count(DISTINCT site_code) AS unique_sites
FROM (SELECT *, date_trunc('month', vaccination_date)::DATE AS vaccination_month FROM dated_events)
GROUP BY ROLLUP (vaccine_type, vaccination_month, site_code)
