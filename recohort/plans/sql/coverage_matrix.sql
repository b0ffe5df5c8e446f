-- uses: normal_reinstalls
SELECT * FROM (SELECT install_date, app_short, CAST(1 AS BIGINT) AS loaded FROM normal_reinstalls)
PIVOT (
    max(loaded)
    FOR app_short IN ('g0_as', 'g0_gp', 'g1_as', 'g1_gp', 'g2_as', 'g2_gp', 'g3_as', 'g3_gp')
)
