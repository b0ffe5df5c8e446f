-- uses: daily_returns
SELECT app_short, install_date + CAST(age AS INT) AS report_date,
       count(DISTINCT user_id) FILTER (age < 1) AS users_1,
       count(DISTINCT user_id) FILTER (age < 7) AS users_7,
       count(DISTINCT user_id) AS users_30
FROM (SELECT *, unnest(range(30)) AS age FROM daily_returns)
GROUP BY ALL
