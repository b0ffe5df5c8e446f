-- uses: typed_snapshots
WITH expected AS (
    SELECT app_short,
           CAST(unnest(generate_series(DATE '2020-10-25', DATE '2023-12-01', INTERVAL 1 DAY))
               AS DATE) AS snapshot_date
    FROM (SELECT DISTINCT app_short FROM activity_snapshots)
),
per_user AS (
    SELECT app_short, snapshot_date, user_id, count(*) AS n,
           count(DISTINCT [last_active]) AS versions
    FROM typed_snapshots WHERE at_midnight GROUP BY ALL
),
exports AS (
    SELECT app_short, snapshot_date, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
           count(user_id) AS user_count, count(user_id) FILTER (versions > 1) AS conflicting_users
    FROM expected
    LEFT JOIN per_user USING (app_short, snapshot_date)
    GROUP BY ALL
)
SELECT *,
       quantile_disc(user_count, 0.5) OVER (
           PARTITION BY app_short ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
       ) AS usual_users,
       user_count < usual_users / 2 AS volume_drop
FROM exports
QUALIFY snapshot_date >= DATE '2020-11-01'
