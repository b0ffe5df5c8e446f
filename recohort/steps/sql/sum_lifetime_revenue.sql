-- uses: install_revenue
SELECT app_short, user_id, revenue_all FROM install_revenue
