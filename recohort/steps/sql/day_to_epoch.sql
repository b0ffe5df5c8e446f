-- uses: reinstall_events
SELECT app_short, user_id, install_date, CAST(epoch(install_date) AS BIGINT) AS hour
FROM reinstall_events
