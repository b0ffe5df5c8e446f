-- uses: return_timeline, linked_purchases
SELECT t.app_short, t.user_id, install_date, install_time, switch_date, reinstall_type,
       player_id, created, revenue_usd,
       CAST(created AS DATE) - CAST(install_time AS DATE) AS days_after
FROM return_timeline t
LEFT JOIN linked_purchases p
  ON p.app_short = t.app_short AND p.user_id = t.user_id
 AND created BETWEEN CAST(install_time AS DATE) AND switch_date
