SELECT id AS user_id, player_id, app AS app_short FROM identities
