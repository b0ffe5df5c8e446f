-- uses: eligible_returns, typed_snapshots
WITH judged AS (
    SELECT e.app_short, e.user_id, install_date, media_source, install_type,
           bool_or(snapshot_date > install_time::DATE + 1) AS seen_1,
           bool_or(snapshot_date > install_time::DATE + 1
                   AND exact_last_active >= install_time::DATE + 1) AS kept_1,
           bool_or(snapshot_date > install_time::DATE + 7) AS seen_7,
           bool_or(snapshot_date > install_time::DATE + 7
                   AND exact_last_active >= install_time::DATE + 7) AS kept_7,
           bool_or(snapshot_date > install_time::DATE + 30) AS seen_30,
           bool_or(snapshot_date > install_time::DATE + 30
                   AND exact_last_active >= install_time::DATE + 30) AS kept_30
    FROM eligible_returns e
    LEFT JOIN typed_snapshots s
      ON s.app_short = e.app_short AND s.user_id = e.user_id
     AND snapshot_time <= switch_date AND exact_last_active <= snapshot_time
    WHERE install_time IS NOT NULL
    GROUP BY ALL
)
SELECT app_short, CAST(date_trunc('month', install_date) AS DATE) AS install_month, media_source,
       install_type, count(*) AS return_count,
       count(*) FILTER (seen_1) AS observed_1, count(*) FILTER (kept_1) AS retained_1,
       retained_1 / nullif(observed_1, 0) AS retention_1,
       count(*) FILTER (seen_7) AS observed_7, count(*) FILTER (kept_7) AS retained_7,
       retained_7 / nullif(observed_7, 0) AS retention_7,
       count(*) FILTER (seen_30) AS observed_30, count(*) FILTER (kept_30) AS retained_30,
       retained_30 / nullif(observed_30, 0) AS retention_30
FROM judged
GROUP BY app_short, install_month, media_source, install_type
