-- uses: archive_load
FROM raw_vaccinations UNION ALL BY NAME FROM archive_load
