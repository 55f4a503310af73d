-- uses: feed_lines, feed_fields
SELECT file_name, len(header)::INTEGER AS column_count,
    concat_ws(',', [name FOR name IN expected IF NOT list_contains(header, name)]) AS missing_fields,
    concat_ws(',', [name FOR name IN expected IF len([1 FOR given IN header IF given = name]) > 1]) AS repeated_fields,
    concat_ws(',', [given FOR given IN header IF NOT list_contains(expected, given)]) AS unknown_columns,
    header = expected AS is_canonical
FROM (
    SELECT *, (SELECT list(upper(field_name) ORDER BY field_no) FROM feed_fields) AS expected
    FROM feed_lines
    WHERE folder = 'archive' AND line_no = header_line_no
)
