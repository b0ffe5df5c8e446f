-- uses: episode_purchases
WITH earned AS (
    SELECT app_short, user_id, install_date,
           sum(revenue_usd) FILTER (days_after <= 7 AND created < switch_date) AS week,
           sum(revenue_usd) FILTER (days_after <= 30 AND created < switch_date) AS month,
           sum(revenue_usd) FILTER (created >= install_time) AS whole
    FROM episode_purchases
    WHERE reinstall_type = 're-engagement'
    GROUP BY ALL
)
SELECT t.app_short, CAST(date_trunc('month', t.install_date) AS DATE) AS install_month,
       media_source,
       count(*) AS episodes, count(DISTINCT t.user_id) AS user_count,
       count(DISTINCT t.user_id) FILTER (whole > 0) AS payers_all,
       coalesce(sum(week), 0) AS revenue_7, coalesce(sum(month), 0) AS revenue_30,
       coalesce(sum(whole), 0) AS revenue_all
FROM return_timeline t
JOIN earned e
  ON e.app_short IS NOT DISTINCT FROM t.app_short AND e.user_id IS NOT DISTINCT FROM t.user_id
 AND e.install_date IS NOT DISTINCT FROM t.install_date
GROUP BY ALL
