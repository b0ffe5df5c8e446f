-- uses: report_apps
SELECT DISTINCT ON (app_short, user_id)
       app_short, user_id, player_id, install_datetime, media_source
FROM users
JOIN partners USING (partner_id)
SEMI JOIN report_apps USING (app_short)
ORDER BY install_datetime, media_source, player_id
