-- uses: usable_events, distinct_links
SELECT DISTINCT app_short, player_id, install_time AS touched_at, media_source
FROM usable_events
JOIN distinct_links USING (app_short, user_id)
