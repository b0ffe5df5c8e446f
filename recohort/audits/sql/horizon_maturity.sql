-- uses: grouped_ledger
WITH horizons AS (
    SELECT *, unnest([7, 30, 90, 180, 365]) AS horizon_days,
           unnest([revenue_7, revenue_30, revenue_90, revenue_180, revenue_365]) AS amount
    FROM grouped_ledger
),
dated AS (
    SELECT *, install_date + horizon_days - if(reinstall_type = 'install', 1, 0) AS last_day
    FROM horizons
)
SELECT app_short, install_month, reinstall_type, horizon_days, count(*) AS ledger_rows,
       count(*) FILTER (last_day < DATE '2023-12-01') AS mature_rows,
       coalesce(sum(amount), 0) AS revenue,
       coalesce(sum(amount) FILTER (last_day < DATE '2023-12-01'), 0) AS mature_revenue
FROM dated
GROUP BY ALL
