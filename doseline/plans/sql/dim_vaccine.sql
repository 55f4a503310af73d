-- uses: dedup_events
SELECT row_number() OVER (ORDER BY product) AS vaccine_id, *, true AS _is_current
FROM (
    SELECT DISTINCT vaccine_product_code, vaccine_product_term, vaccine_manufacturer, dose_unit_code, dose_unit_term
    FROM dedup_events
) AS product
WHERE vaccine_product_code IS NOT NULL
