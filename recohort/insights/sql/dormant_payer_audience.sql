-- uses: typed_snapshots, linked_purchases, absence_buckets
WITH absences AS (
    SELECT app_short, user_id, CAST(max(exact_last_active) AS DATE) AS last_active_date,
           DATE '2023-12-01' - last_active_date AS days_away
    FROM typed_snapshots
    WHERE snapshot_time <= DATE '2023-12-01' AND exact_last_active <= snapshot_time
    GROUP BY app_short, user_id
)
SELECT absences.*, bucket, sum(revenue_usd) AS lifetime_revenue
FROM absences
JOIN absence_buckets ON days_away BETWEEN least_days AND most_days
JOIN linked_purchases USING (app_short, user_id)
WHERE created < DATE '2023-12-01'
GROUP BY ALL
HAVING lifetime_revenue > 0
