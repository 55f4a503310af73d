-- uses: dedup_events
SELECT row_number() OVER (ORDER BY place) AS site_id, *, true AS _is_current
FROM (SELECT DISTINCT site_code, site_code_type_uri, location_code, location_code_type_uri FROM dedup_events) AS place
