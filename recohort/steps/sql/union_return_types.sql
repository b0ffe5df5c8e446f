-- uses: all_returns
SELECT * EXCLUDE (reinstall_type, precedence), reinstall_type FROM all_returns
