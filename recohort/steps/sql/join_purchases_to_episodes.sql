-- uses: eligible_returns, join_fallback_key
SELECT app_short, user_id, install_date, player_id, created, revenue_usd, weight
FROM eligible_returns
JOIN join_fallback_key USING (app_short, user_id)
JOIN purchases USING (app_short, player_id)
WHERE created BETWEEN CAST(install_time AS DATE) AND switch_date
