SELECT * FROM raw_vaccinations WHERE _loaded_at < '2024-05-01'
