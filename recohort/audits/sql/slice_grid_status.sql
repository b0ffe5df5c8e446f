-- uses: planned_slices, backfill_events, typed_snapshots, normal_reinstalls
WITH reported AS (SELECT app_short, install_date, count(*) AS n FROM backfill_events GROUP BY ALL),
exported AS (
    SELECT app_short, snapshot_date AS install_date, count(*) AS n
    FROM typed_snapshots WHERE at_midnight GROUP BY ALL
),
loaded AS (SELECT app_short, install_date, count(*) AS n FROM normal_reinstalls GROUP BY ALL)
SELECT app_short, install_date, strftime(install_date, '%Y-%m-01') AS month_key,
       coalesce(reported.n, 0) AS event_count,
       coalesce(exported.n, 0) AS snapshot_rows,
       coalesce(loaded.n, 0) AS loaded_rows,
       CASE WHEN loaded_rows > 0 THEN 'loaded'
            WHEN event_count = 0 THEN 'no_events'
            WHEN snapshot_rows = 0 THEN 'no_snapshot'
            ELSE 'no_match'
       END AS status
FROM planned_slices
LEFT JOIN reported USING (app_short, install_date)
LEFT JOIN exported USING (app_short, install_date)
LEFT JOIN loaded USING (app_short, install_date)
