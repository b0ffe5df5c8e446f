-- uses: cohort_members
WITH lives AS (
    SELECT *, unnest(generate_series(0, date_diff('month', install_month, DATE '2023-11-01')))
                  AS age_months
    FROM cohort_members
),
spend AS (
    SELECT l.app_short, install_month, age_months, user_id, coalesce(sum(revenue_usd), 0) AS spend
    FROM lives l
    LEFT JOIN purchases p
      ON p.app_short = l.app_short AND p.player_id = l.player_id
     AND date_trunc('month', created) = install_month + to_months(age_months)
    GROUP BY ALL
)
SELECT app_short, install_month, age_months, count(*) AS cohort_users,
       count(*) FILTER (spend > 0) AS payers, sum(spend) AS revenue,
       sum(sum(spend)) OVER (PARTITION BY app_short, install_month ORDER BY age_months)
           AS cumulative_revenue,
       cumulative_revenue / cohort_users AS revenue_per_user
FROM spend
GROUP BY app_short, install_month, age_months
