-- uses: lost_candidates, normal_reinstalls
WITH unknown_links AS (
    SELECT id AS user_id FROM identities ANTI JOIN users USING (player_id)
)
SELECT c.*, CAST(c.install_date - 181 AS TIMESTAMP) AS last_active
FROM lost_candidates c
JOIN unknown_links USING (user_id)
ANTI JOIN users USING (user_id)
ANTI JOIN normal_reinstalls n ON n.app_short = c.app_short AND n.user_id = c.user_id
