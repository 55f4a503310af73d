-- uses: feed_lineage
SELECT * EXCLUDE (_loaded_at) FROM feed_lineage
