WITH payments AS (
    SELECT *, created > lag(created) OVER history + INTERVAL 720 HOURS AS lapsed
    FROM purchases
    WHERE app_short IS NOT NULL AND player_id IS NOT NULL AND created IS NOT NULL
      AND revenue_usd > 0
    WINDOW history AS (PARTITION BY app_short, player_id ORDER BY created)
),
numbered AS (
    SELECT *, count(*) FILTER (lapsed) OVER (PARTITION BY app_short, player_id ORDER BY created)
                  AS spell
    FROM payments
)
SELECT app_short, player_id, min(created) AS spell_start, max(created) AS spell_end,
       count(*) AS purchase_rows, sum(revenue_usd) AS revenue
FROM numbered
GROUP BY app_short, player_id, spell
