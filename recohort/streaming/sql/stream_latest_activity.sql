-- uses: typed_snapshots
SELECT DISTINCT ON (app_short, user_id) app_short, user_id, snapshot_time, last_active
FROM typed_snapshots
WHERE user_id IS NOT NULL
ORDER BY snapshot_time DESC, last_active DESC NULLS LAST
