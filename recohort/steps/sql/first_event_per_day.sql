-- uses: backfill_events
SELECT DISTINCT ON (app_short, user_id, install_date) * EXCLUDE (feed, traffic, event_time, month)
FROM backfill_events
ORDER BY install_time, media_source, country_code
