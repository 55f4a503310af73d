-- uses: fact_events
SELECT vaccine_product_term, count(*) AS event_count FROM fact_events GROUP BY ALL
