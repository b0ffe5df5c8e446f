-- uses: member_returns
SELECT app_short, install_month, media_source, count(*) AS cohort_users,
       count(*) FILTER (return_date <= install_date + 30) AS returned_30,
       count(*) FILTER (return_date <= install_date + 90) AS returned_90,
       count(*) FILTER (return_date <= install_date + 180) AS returned_180,
       count(*) FILTER (return_date <= install_date + 365) AS returned_365,
       count(return_date) AS returned_ever
FROM member_returns
GROUP BY ALL
