-- uses: return_timeline, linked_purchases
SELECT app_short, user_id, install_date, reinstall_type,
       coalesce(sum(revenue_usd) FILTER (
           created BETWEEN CAST(last_active AS DATE) - 30 AND last_active
       ), 0) AS spend_before,
       coalesce(sum(revenue_usd) FILTER (
           created >= install_time AND created < CAST(install_time AS DATE) + 31
       ), 0) AS spend_after,
       CASE WHEN spend_before > 0 THEN if(spend_after > 0, 'kept', 'lapsed')
            ELSE if(spend_after > 0, 'new', 'none')
       END AS payer_change
FROM return_timeline
LEFT JOIN linked_purchases USING (app_short, user_id)
WHERE reinstall_type <> 'lost' AND app_short IS NOT NULL AND user_id IS NOT NULL
  AND last_active < install_time
GROUP BY app_short, user_id, install_date, reinstall_type
