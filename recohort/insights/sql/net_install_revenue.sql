-- uses: attribution_ledger, eligible_returns
WITH returned AS (SELECT DISTINCT app_short, user_id, true AS has_returned FROM eligible_returns)
SELECT app_short, first_install_month AS install_month, media_source,
       count(DISTINCT user_id) AS installs,
       count(DISTINCT user_id) FILTER (has_returned) AS returned_users,
       coalesce(sum(revenue_all), 0) AS gross_all,
       coalesce(sum(revenue_90), 0) - coalesce(sum(revenue_90_after_r_minus), 0) AS net_90,
       coalesce(sum(revenue_180), 0) - coalesce(sum(revenue_180_after_r_minus), 0) AS net_180,
       coalesce(sum(revenue_365), 0) - coalesce(sum(revenue_365_after_r_minus), 0) AS net_365,
       coalesce(sum(revenue_all), 0) - coalesce(sum(revenue_all_after_r_minus), 0) AS net_all
FROM attribution_ledger
LEFT JOIN returned USING (app_short, user_id)
WHERE reinstall_type = 'install'
GROUP BY ALL
