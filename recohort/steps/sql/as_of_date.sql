-- uses: tag_literal
SELECT app_short, user_id, install_time, TIMESTAMP '2023-12-01' AS as_of FROM tag_literal
