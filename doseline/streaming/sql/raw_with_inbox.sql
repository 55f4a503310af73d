-- uses: inbox_records
FROM raw_vaccinations UNION ALL BY NAME FROM inbox_records
