-- uses: daily_returns
SELECT a.app_short AS from_app, b.app_short AS to_app,
       count(DISTINCT (user_id, a.install_date)) AS followed_returns,
       count(*) FILTER (a.install_date = b.install_date) AS same_day_returns,
       count(DISTINCT user_id) AS user_count
FROM daily_returns a
JOIN daily_returns b USING (user_id)
WHERE a.app_short <> b.app_short AND b.install_date - a.install_date BETWEEN 0 AND 30
GROUP BY ALL
