-- uses: first_install_in_range, player_spend
SELECT * RENAME (spend AS revenue_usd)
FROM first_install_in_range
LEFT JOIN player_spend USING (app_short, player_id)
