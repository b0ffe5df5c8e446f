-- uses: daily_returns, typed_snapshots
WITH states AS (
    SELECT app_short, user_id, snapshot_time, max(last_active) AS last_active
    FROM typed_snapshots
    GROUP BY ALL
)
SELECT r.*, snapshot_time, last_active, install_date - CAST(last_active AS DATE) AS days_away
FROM daily_returns r
ASOF LEFT JOIN states s
  ON s.app_short = r.app_short AND s.user_id = r.user_id
 AND CAST(install_date AS TIMESTAMP) >= snapshot_time
