-- uses: backfill_events, typed_snapshots
SELECT DISTINCT e.* EXCLUDE (feed, traffic, event_time, month), last_active
FROM backfill_events e
JOIN typed_snapshots s
  ON s.app_short = e.app_short AND s.user_id = e.user_id AND snapshot_time = install_date
