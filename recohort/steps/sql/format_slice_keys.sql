-- uses: usable_events
SELECT DISTINCT app_short, install_date, strftime(install_date, '%Y-%m-01') AS month_key,
       strftime(install_date, '%Y-%m-%d') AS day_key
FROM usable_events
