-- uses: player_spend
WITH links AS (
    SELECT app AS app_short, id AS user_id, player_id,
           row_number() OVER (PARTITION BY app, id, player_id) AS copy
    FROM identities
    WHERE app IS NOT NULL AND id IS NOT NULL
)
SELECT app_short, user_id, count(*) AS link_rows, count(*) - count(player_id) AS null_links,
       count(DISTINCT player_id) AS player_count,
       coalesce(sum(spend) FILTER (copy = 1), 0) AS revenue_once,
       coalesce(sum(spend), 0) AS revenue_per_link
FROM links
LEFT JOIN player_spend USING (app_short, player_id)
GROUP BY ALL
HAVING link_rows >= 2
