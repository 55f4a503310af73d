-- uses: feed_files
SELECT *, first(line_no) OVER file AS header_line_no, first(field_values) OVER file AS header
FROM (
    SELECT *, list_transform(
        regexp_extract_all(line_text, '"((?:[^"\\]|\\.)*)"', 1), lambda run: regexp_replace(run, '\\(["\\])', '\1', 'g')
    ) AS field_values
    FROM (
        SELECT folder, file_name, received_at, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(text, '\r\n|\r|\n') AS lines FROM feed_files)
    )
    WHERE regexp_matches(line_text, '[^ \t]')
)
WINDOW file AS (PARTITION BY folder, file_name ORDER BY line_no)
