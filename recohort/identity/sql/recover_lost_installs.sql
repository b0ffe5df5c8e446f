-- uses: lost_reinstalls
WITH RECURSIVE arcs (node, other) AS (
    SELECT 'u' || id, 'p' || player_id FROM identities
    UNION
    SELECT 'p' || player_id, 'u' || id FROM identities
),
installed (node, install_datetime) AS (
    SELECT unnest(['u' || user_id, 'p' || player_id]), install_datetime FROM users
),
walk (user_id, node, hops) USING KEY (user_id, node) AS (
    SELECT DISTINCT user_id, 'u' || user_id, CAST(0 AS BIGINT) FROM lost_reinstalls
    UNION ALL
    SELECT DISTINCT walk.user_id, other, walk.hops + 1
    FROM walk
    JOIN arcs USING (node)
    ANTI JOIN recurring.walk seen ON seen.user_id = walk.user_id AND seen.node = other
    WHERE other IS NOT NULL
)
SELECT DISTINCT ON (user_id)
       user_id, if(installed.node IS NULL, NULL, walk.hops) AS hops,
       install_datetime AS first_install_time
FROM walk
LEFT JOIN installed ON installed.node = walk.node
ORDER BY installed.node IS NULL, walk.hops, install_datetime
