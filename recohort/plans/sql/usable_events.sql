-- uses: reinstall_events
SELECT * FROM reinstall_events
WHERE app_short IS NOT NULL AND user_id IS NOT NULL AND install_time IS NOT NULL
