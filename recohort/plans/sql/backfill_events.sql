-- uses: reinstall_events, report_apps
SELECT * FROM reinstall_events
SEMI JOIN report_apps USING (app_short)
WHERE install_date BETWEEN DATE '2021-01-01' AND DATE '2023-09-30'
  AND month = date_trunc('month', install_date)
