-- uses: report_apps
SELECT * FROM users SEMI JOIN report_apps USING (app_short)
