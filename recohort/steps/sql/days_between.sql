-- uses: tag_literal
SELECT app_short, user_id, last_active, install_time,
       CAST(install_time AS DATE) - CAST(last_active AS DATE) AS days_away
FROM tag_literal
