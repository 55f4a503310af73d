-- uses: feed_files, feed_lines
SELECT preview, file_name, line_no, column_no::INTEGER AS column_no,
    header[column_no] AS header_name, field_values[column_no] AS cell_text, total_rows
FROM (
    SELECT *, max(line_no) OVER (PARTITION BY preview) - header_line_no AS total_rows
    FROM feed_lines
    JOIN (
        (SELECT 'sample' AS preview, 10 AS max_lines, 10 AS max_columns, folder, file_name
        FROM feed_files ORDER BY folder DESC, file_name LIMIT 1)
        UNION ALL
        (SELECT 'named', 50, NULL, folder, file_name
        FROM feed_files WHERE folder = 'archive' AND text IS NOT NULL ORDER BY file_size DESC, file_name LIMIT 1)
    ) USING (folder, file_name)
), unnest(generate_series(1, least(len(header), len(field_values), max_columns))) AS places (column_no)
WHERE line_no - header_line_no BETWEEN 1 AND max_lines
