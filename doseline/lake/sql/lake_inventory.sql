-- uses: table_sizes
SELECT (row_number() OVER (ORDER BY schema_name, table_name))::INTEGER AS list_no, schema_name, table_name,
    'BASE TABLE' AS table_type, row_count, row_count > 0 AS is_shown
FROM (FROM table_sizes UNION ALL SELECT 'reference', 'ref_file_audit', 0)
