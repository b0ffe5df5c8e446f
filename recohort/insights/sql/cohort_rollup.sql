-- uses: attribution_ledger
SELECT grouping(app_short, install_year, reinstall_type) AS rolled_up,
       app_short, install_year, reinstall_type,
       count(DISTINCT installer) AS installs,
       count(DISTINCT user_id) FILTER (l.revenue_30 > 0) AS payers_30,
       count(DISTINCT user_id) FILTER (l.revenue_all > 0) AS payers_all,
       coalesce(sum(l.revenue_30), 0) AS revenue_30,
       coalesce(sum(l.revenue_all), 0) AS revenue_all
FROM (
    SELECT *, year(install_date) AS install_year,
           if(reinstall_type = 'hidden', NULL, user_id) AS installer
    FROM attribution_ledger
) l
GROUP BY CUBE (app_short, install_year, reinstall_type)
HAVING count(*) > 0
