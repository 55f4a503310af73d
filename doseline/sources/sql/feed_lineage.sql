-- uses: feed_records
SELECT * EXCLUDE (folder) FROM feed_records WHERE folder = 'archive'
