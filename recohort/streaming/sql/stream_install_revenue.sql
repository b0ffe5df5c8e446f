-- uses: install_revenue
SELECT app_short, CAST(date_trunc('month', install_date) AS DATE) AS install_month,
       count(DISTINCT user_id) AS installs,
       count(if(COLUMNS('^revenue_(.+)$') > 0, user_id, NULL)) AS 'payers_\1',
       coalesce(sum(COLUMNS('^revenue_.+$')), 0) AS '\0'
FROM install_revenue
GROUP BY ALL
