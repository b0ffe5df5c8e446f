-- For every identity row, the player whose purchases it brings to its user's returns.
-- uses: first_installs
SELECT app AS app_short, id AS user_id, coalesce(f.player_id, identities.player_id) AS player_id
FROM identities
LEFT JOIN first_installs f ON f.app_short = app AND f.user_id = id
