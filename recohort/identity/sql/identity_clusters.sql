WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.id AS user_id, b.id AS other
    FROM identities a
    JOIN identities b USING (player_id)
    WHERE a.id <> b.id
),
reach (origin, user_id) AS (
    SELECT id, id FROM identities WHERE id IS NOT NULL
    UNION
    SELECT origin, other FROM reach JOIN neighbours USING (user_id)
),
members AS (SELECT user_id, min(origin) AS cluster_id FROM reach GROUP BY user_id),
sizes AS (
    SELECT cluster_id, count(DISTINCT user_id) AS cluster_users,
           count(DISTINCT player_id) AS cluster_players
    FROM members
    JOIN identities ON id = user_id
    GROUP BY cluster_id
)
SELECT * FROM members JOIN sizes USING (cluster_id)
