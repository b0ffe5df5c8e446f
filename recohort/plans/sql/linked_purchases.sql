-- Each purchase, once for every user that is linked to its player.
-- uses: distinct_links
SELECT app_short, user_id, player_id, created, revenue_usd
FROM purchases
JOIN distinct_links USING (app_short, player_id)
