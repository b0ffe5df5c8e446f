SELECT *, coalesce(revenue_usd, 0) AS amount FROM purchases
