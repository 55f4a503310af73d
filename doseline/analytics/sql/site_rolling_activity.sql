-- uses: dated_events
SELECT site_code, day AS vaccination_date, count(*) FILTER (e.vaccination_date = day) AS event_count,
    count(*) AS events_7d, count(DISTINCT nhs_number) AS patients_7d,
    (day - lag(day) OVER (PARTITION BY site_code ORDER BY day) - 1)::INTEGER AS silent_days
FROM (SELECT DISTINCT site_code, vaccination_date AS day FROM dated_events)
JOIN dated_events AS e USING (site_code)
WHERE day - e.vaccination_date BETWEEN 0 AND 6
GROUP BY site_code, day
