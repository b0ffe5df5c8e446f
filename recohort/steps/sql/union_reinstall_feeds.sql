-- uses: reinstall_events
SELECT * EXCLUDE (feed, install_date, event_time, month) FROM reinstall_events
