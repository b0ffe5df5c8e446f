-- uses: daily_returns, linked_purchases
SELECT app_short, user_id, install_date, install_time,
       min(created) FILTER (created >= install_time AND revenue_usd > 0) AS first_purchase,
       CAST(first_purchase AS DATE) - install_date AS days_to_purchase
FROM daily_returns
LEFT JOIN linked_purchases USING (app_short, user_id)
GROUP BY app_short, user_id, install_date, install_time
