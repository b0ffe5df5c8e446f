-- uses: reinstall_events, report_apps
SELECT DISTINCT ON (user_id, install_date) * EXCLUDE (feed, traffic, event_time, month)
FROM reinstall_events
SEMI JOIN report_apps USING (app_short)
WHERE user_id IS NOT NULL
  AND month BETWEEN DATE '2021-01-01' AND DATE '2023-10-01'
  AND event_time >= DATE '2021-01-01' AND event_time < DATE '2023-11-01'
ORDER BY install_time, app_short, media_source, country_code
