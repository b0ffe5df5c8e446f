-- uses: typed_snapshots, usable_events
WITH states AS (
    SELECT app_short, user_id, snapshot_time, max(last_active) AS seen_again
    FROM typed_snapshots
    WHERE user_id IS NOT NULL AND last_active IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT *, lag(seen_again) OVER history AS left_at, lag(snapshot_time) OVER history AS absent_at
    FROM states
    WINDOW history AS (PARTITION BY app_short, user_id ORDER BY snapshot_time)
)
SELECT app_short, user_id, snapshot_time, left_at, seen_again,
       CAST(seen_again AS DATE) - CAST(left_at AS DATE) AS days_away,
       EXISTS (
           SELECT 1 FROM usable_events e
           WHERE e.app_short = pairs.app_short AND e.user_id = pairs.user_id
             AND install_time > left_at AND install_time <= snapshot_time
       ) AS reported
FROM pairs
WHERE CAST(absent_at AS DATE) - CAST(left_at AS DATE) >= 30 AND seen_again > absent_at
