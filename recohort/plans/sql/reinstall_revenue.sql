-- uses: eligible_returns, candidate_revenue
SELECT e.* EXCLUDE (install_time, days_away), c.* EXCLUDE (app_short, user_id, install_date)
FROM eligible_returns e
JOIN candidate_revenue c
  ON c.app_short = e.app_short AND c.user_id = e.user_id
 AND c.install_date IS NOT DISTINCT FROM e.install_date
