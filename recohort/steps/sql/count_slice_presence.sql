-- uses: normal_reinstalls
SELECT DISTINCT app_short, install_date, CAST(1 AS BIGINT) AS loaded FROM normal_reinstalls
