-- uses: install_revenue, reinstall_revenue
WITH first_returns AS (
    SELECT app_short, user_id, COLUMNS('^revenue_(90|180|365|all)$') AS '\0_after_r_minus'
    FROM reinstall_revenue
    WHERE return_number = 1
)
SELECT app_short, user_id, install_date,
       CAST(date_trunc('month', install_date) AS DATE) AS first_install_month,
       country_code, media_source, 'install' AS install_type, 'install' AS reinstall_type,
       COLUMNS('^revenue_')
FROM install_revenue
LEFT JOIN first_returns USING (app_short, user_id)
UNION ALL
SELECT app_short, user_id, install_date, CAST(date_trunc('month', first_install_time) AS DATE),
       country_code, media_source, install_type, reinstall_type, COLUMNS('^revenue_'), 0, 0, 0, 0
FROM reinstall_revenue
