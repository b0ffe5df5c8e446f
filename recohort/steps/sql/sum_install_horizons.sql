-- uses: install_revenue
SELECT app_short, user_id, COLUMNS('^revenue_[0-9]+$') FROM install_revenue
