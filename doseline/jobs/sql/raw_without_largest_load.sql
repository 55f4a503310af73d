SELECT * FROM raw_vaccinations
WHERE _loaded_at <> (SELECT _loaded_at FROM raw_vaccinations GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
