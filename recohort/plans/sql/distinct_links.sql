SELECT DISTINCT app AS app_short, id AS user_id, player_id
FROM identities
WHERE app IS NOT NULL AND id IS NOT NULL AND player_id IS NOT NULL
