-- uses: feed_files, feed_lines
SELECT *, CASE WHEN text IS NULL THEN 'error' WHEN record_count = 0 THEN 'empty' ELSE 'loaded' END AS status
FROM (
    SELECT *, (
        SELECT count(*) FROM feed_lines AS l
        WHERE l.folder = f.folder AND l.file_name = f.file_name AND line_no > header_line_no
    ) AS record_count
    FROM feed_files AS f
)
