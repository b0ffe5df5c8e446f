-- uses: usable_events
SELECT DISTINCT feed, app_short, user_id, install_time, country_code, media_source,
       CAST(date_trunc('month', install_time) AS DATE) AS return_month
FROM usable_events
WHERE user_id <> ''
