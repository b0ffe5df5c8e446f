SELECT app_short, player_id, count(*) AS purchase_rows, sum(revenue_usd) AS spend
FROM purchases
GROUP BY ALL
