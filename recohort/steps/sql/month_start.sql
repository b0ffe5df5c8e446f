SELECT *, CAST(date_trunc('month', install_datetime) AS DATE) AS install_month FROM users
