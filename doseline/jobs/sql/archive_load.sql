-- uses: feed_lineage
SELECT * REPLACE (TIMESTAMP '9999-01-01' AS _loaded_at) FROM feed_lineage
