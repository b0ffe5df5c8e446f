SELECT app_short,
       event_user AS user_id,
       make_timestamp(hour * 1000000) AS snapshot_time,
       CAST(snapshot_time AS DATE) AS snapshot_date,
       hour % 86400 = 0 AS at_midnight,
       make_timestamp(s.last_active // 1000 * 1000000) AS last_active,
       make_timestamp(s.last_active * 1000) AS exact_last_active
FROM activity_snapshots s
