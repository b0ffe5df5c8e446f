-- uses: report_apps
SELECT app_short,
       CAST(unnest(generate_series(DATE '2021-01-01', DATE '2023-09-30', INTERVAL 1 DAY)) AS DATE)
           AS install_date
FROM report_apps
