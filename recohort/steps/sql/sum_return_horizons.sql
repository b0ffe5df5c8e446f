-- uses: reinstall_revenue
SELECT app_short, user_id, install_date, COLUMNS('^revenue_[0-9]+$') FROM reinstall_revenue
