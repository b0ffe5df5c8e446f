-- uses: first_installs
SELECT *, CAST(install_datetime AS DATE) AS install_date,
       CAST(date_trunc('month', install_datetime) AS DATE) AS install_month
FROM first_installs
WHERE user_id IS NOT NULL AND install_date BETWEEN DATE '2021-01-01' AND DATE '2023-10-31'
