-- uses: refresh_models
FROM refresh_models UNION ALL SELECT 'raw', 'raw_vaccinations', count(*) FROM raw_vaccinations
