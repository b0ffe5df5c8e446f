-- uses: reinstall_events
SELECT app_short, user_id, install_date, CAST(install_date - 181 AS TIMESTAMP) AS last_active
FROM reinstall_events
