-- uses: feed_lines
SELECT file_name, line_no, len(header)::INTEGER AS header_count, field_values
FROM feed_lines
WHERE folder = 'archive' AND line_no > header_line_no
