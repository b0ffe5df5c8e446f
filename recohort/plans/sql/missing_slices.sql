-- uses: normal_reinstalls
SELECT unnest((SELECT list(DISTINCT app_short) FROM normal_reinstalls)) AS app_short, install_date
FROM (SELECT DISTINCT install_date FROM normal_reinstalls)
EXCEPT
SELECT app_short, install_date FROM normal_reinstalls
