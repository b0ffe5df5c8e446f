-- uses: eligible_candidates, candidate_revenue
WITH tried AS (
    SELECT CAST(unnest([7, 14, 30, 60, 90, 180]) AS BIGINT) AS min_days, e.*,
           c.revenue_30 AS month, c.revenue_all AS whole
    FROM eligible_candidates e
    JOIN candidate_revenue c
      ON c.app_short = e.app_short AND c.user_id = e.user_id
     AND c.install_date IS NOT DISTINCT FROM e.install_date
)
SELECT min_days, app_short, reinstall_type, count(*) AS return_count,
       count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (whole > 0) AS payers_all,
       coalesce(sum(month), 0) AS revenue_30, coalesce(sum(whole), 0) AS revenue_all
FROM tried
WHERE days_away >= min_days OR reinstall_type = 'lost'
GROUP BY ALL
