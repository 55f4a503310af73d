-- uses: stage_rename, fact_events
SELECT (SELECT count(*) FROM stage_rename) AS staging, (SELECT count(*) FROM fact_events) AS marts
