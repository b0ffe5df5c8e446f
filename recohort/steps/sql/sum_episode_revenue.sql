-- uses: reinstall_revenue
SELECT app_short, user_id, install_date, revenue_all FROM reinstall_revenue
