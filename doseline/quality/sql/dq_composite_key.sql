SELECT unique_id, unique_id_uri, count(unique_id || unique_id_uri) AS record_count
FROM raw_vaccinations
GROUP BY ALL
HAVING record_count > 1
