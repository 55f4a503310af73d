-- uses: feed_lines
SELECT file_name, line_no,
    CASE
        WHEN len(field_values) = 0 THEN 'no_values'
        WHEN field_values = header THEN 'repeated_header'
        WHEN len(field_values) < len(header) THEN 'too_few_values'
        WHEN len(field_values) > len(header) THEN 'too_many_values'
    END AS problem,
    len(header)::INTEGER AS header_count, len(field_values)::INTEGER AS value_count, line_text
FROM feed_lines
WHERE folder = 'archive' AND line_no > header_line_no AND problem IS NOT NULL
