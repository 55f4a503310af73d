SELECT * REPLACE (max(_loaded_at) AS _loaded_at), count(*) AS copies FROM raw_vaccinations GROUP BY ALL
