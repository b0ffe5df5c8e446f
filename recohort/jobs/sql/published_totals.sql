-- uses: cohort_report
SELECT (SELECT run_time::DATE FROM run_midnight) AS run_date, app_short, reinstall_type,
       count(switch_date) AS episodes,
       count(*) FILTER (switch_date = (FROM run_midnight)) AS open_episodes,
       count(installs) AS report_rows,
       coalesce(sum(COLUMNS('^(installs|revenue_30|revenue_all)$')), 0) AS '\0'
FROM (FROM return_timeline UNION ALL BY NAME FROM cohort_report)
GROUP BY app_short, reinstall_type
