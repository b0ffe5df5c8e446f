-- uses: reinstall_revenue
WITH previous AS (
    SELECT app_short, user_id, return_number + 1 AS return_number, install_date AS previous_date
    FROM reinstall_revenue
)
SELECT app_short, return_number, count(*) AS return_count,
       count(*) FILTER (revenue_30 > 0) AS payers_30,
       avg(coalesce(revenue_30, 0)) AS mean_revenue_30,
       avg(coalesce(revenue_all, 0)) AS mean_revenue_all,
       quantile_cont(install_date - previous_date, 0.5) AS median_gap_days
FROM reinstall_revenue
LEFT JOIN previous USING (app_short, user_id, return_number)
GROUP BY ALL
