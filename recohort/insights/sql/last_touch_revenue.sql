-- uses: player_touches
WITH touches AS (
    SELECT *, 'reinstall' AS touch_type FROM player_touches
    UNION ALL
    SELECT app_short, player_id, install_datetime, media_source, 'install'
    FROM users JOIN partners USING (partner_id)
),
credited AS (
    SELECT DISTINCT ON (purchase) p.*, touch_type, media_source
    FROM (SELECT *, row_number() OVER () AS purchase FROM purchases) p
    LEFT JOIN touches t
      ON t.app_short = p.app_short AND t.player_id = p.player_id AND touched_at <= created
    ORDER BY touched_at DESC, touch_type, media_source
)
SELECT app_short, CAST(date_trunc('month', created) AS DATE) AS purchase_month,
       coalesce(touch_type, 'none') AS touch_type, media_source,
       count(*) AS purchase_rows, coalesce(sum(revenue_usd), 0) AS revenue
FROM credited
GROUP BY ALL
