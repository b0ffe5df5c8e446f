WITH records AS (
    SELECT users.*, partners.partner_id IS NOT NULL AS usable
    FROM users
    LEFT JOIN partners ON partners.partner_id = users.partner_id
),
flagged AS (
    SELECT *,
           count(DISTINCT install_datetime) OVER own > 1 AS repeats,
           NOT bool_or(usable) OVER own AS dropped,
           bool_or(usable AND install_datetime < DATE '2021-01-01') OVER own AS early,
           bool_or(
               usable AND install_datetime >= DATE '2021-01-01'
               AND install_datetime < DATE '2023-11-01'
           ) OVER own AS in_range
    FROM records
    WINDOW own AS (PARTITION BY app_short, user_id)
)
SELECT app_short, count(*) AS install_rows, count(*) FILTER (NOT usable) AS no_partner_rows,
       count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (repeats) AS repeat_installers,
       count(DISTINCT user_id) FILTER (dropped) AS dropped_users,
       count(DISTINCT user_id) FILTER (early AND in_range) AS shifted_users
FROM flagged
GROUP BY ALL
