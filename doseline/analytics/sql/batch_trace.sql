-- uses: dated_events
SELECT upper(trim(batch_number, ' ')) AS batch, vaccine_product_code, count(*) AS event_count,
    count(DISTINCT nhs_number) AS unique_patients, count(DISTINCT site_code) AS unique_sites,
    min(vaccination_date) AS first_used, max(vaccination_date) AS last_used,
    count(*) FILTER (vaccination_date > expiry_date) AS expired_doses
FROM dated_events
WHERE batch <> ''
GROUP BY ALL
