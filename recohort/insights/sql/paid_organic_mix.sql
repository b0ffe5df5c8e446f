-- uses: usable_events
WITH firsts AS (
    SELECT DISTINCT ON (app_short, user_id, install_date) *
    FROM usable_events
    ORDER BY install_time, traffic DESC
),
months AS (
    SELECT app_short, CAST(date_trunc('month', install_date) AS DATE) AS return_month,
           count(*) FILTER (traffic = 'paid') AS paid_returns,
           count(*) FILTER (traffic = 'organic') AS organic_returns,
           paid_returns / count(*) AS paid_share
    FROM firsts
    GROUP BY app_short, return_month
)
SELECT months.*, previous.paid_share AS previous_share
FROM months
LEFT JOIN months previous
  ON previous.app_short = months.app_short
 AND previous.return_month + INTERVAL 1 MONTH = months.return_month
