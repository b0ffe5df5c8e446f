SELECT *, make_timestamp(last_active // 1000 * 1000000) AS active_at FROM activity_snapshots
