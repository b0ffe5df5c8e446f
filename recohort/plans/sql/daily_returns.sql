-- uses: usable_events
SELECT app_short, user_id, install_date, min(install_time) AS install_time
FROM usable_events
GROUP BY ALL
