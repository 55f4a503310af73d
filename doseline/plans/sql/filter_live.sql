-- uses: validate_status
SELECT * FROM validate_status WHERE validation_status = 'valid' AND action_flag IN ('new', 'update')
