-- uses: tag_literal
SELECT * EXCLUDE (reinstall_type) FROM tag_literal
