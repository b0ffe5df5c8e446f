-- The records of each user's first install within the report's days.
-- uses: report_apps
SELECT app_short, user_id, CAST(install_datetime AS DATE) AS install_date,
       country AS country_code, media_source, player_id
FROM users
JOIN partners USING (partner_id)
SEMI JOIN report_apps USING (app_short)
WHERE install_datetime >= DATE '2021-01-01' AND install_datetime < DATE '2023-11-01'
QUALIFY rank() OVER (
    PARTITION BY app_short, user_id ORDER BY install_datetime, media_source, country
) = 1
