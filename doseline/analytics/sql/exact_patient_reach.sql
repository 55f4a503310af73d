-- uses: dated_events
SELECT ['site_month', 'month', 'all'][bit_count(grouping(vaccination_month, site_code)) + 1] AS grain,
    site_code, vaccination_month, count(*) AS event_count, count(DISTINCT nhs_number) AS patients
FROM (SELECT *, date_trunc('month', vaccination_date)::DATE AS vaccination_month FROM dated_events)
GROUP BY ROLLUP (vaccination_month, site_code)
