-- uses: backfill_events, typed_snapshots
WITH winners AS (
    SELECT DISTINCT ON (app_short, user_id, install_date) *
    FROM backfill_events
    ORDER BY install_time, media_source, country_code
)
SELECT DISTINCT w.* EXCLUDE (feed, traffic, event_time, month), s.last_active
FROM winners w
JOIN typed_snapshots s
  ON s.app_short = w.app_short AND s.user_id = w.user_id AND s.snapshot_time = w.install_date
