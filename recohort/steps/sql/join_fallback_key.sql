-- uses: credited_players, player_spend
SELECT *
FROM (
    SELECT user_id, player_id, app_short, count(*) AS weight
    FROM credited_players
    WHERE user_id IS NOT NULL AND player_id IS NOT NULL AND app_short IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN player_spend USING (player_id, app_short)
