-- uses: typed_snapshots, absence_buckets
WITH absences AS (
    SELECT app_short, snapshot_date, user_id,
           snapshot_date - CAST(max(exact_last_active) AS DATE) AS days_away
    FROM typed_snapshots
    WHERE at_midnight AND user_id IS NOT NULL
    GROUP BY app_short, snapshot_date, user_id
),
counted AS (
    SELECT app_short, snapshot_date,
           if(days_away IS NULL, 'unknown', coalesce(b.bucket, 'active')) AS bucket,
           count(*) AS user_count
    FROM absences
    LEFT JOIN absence_buckets b ON days_away BETWEEN least_days AND most_days
    GROUP BY ALL
)
SELECT *, user_count / sum(user_count) OVER (PARTITION BY app_short, snapshot_date) AS user_share
FROM counted
