-- uses: file_outcomes
SELECT file_name, status, record_count FROM file_outcomes WHERE folder = 'inbox'
