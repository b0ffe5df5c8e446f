-- uses: member_returns
WITH durations AS (
    SELECT app_short, least(return_date, DATE '2023-11-30') - install_date AS duration_days,
           CAST(sum(count(*)) OVER (PARTITION BY app_short ORDER BY duration_days DESC) AS BIGINT)
               AS at_risk,
           count(*) FILTER (return_date <= DATE '2023-11-30') AS returned,
           count(*) - returned AS censored
    FROM member_returns
    GROUP BY app_short, duration_days
)
SELECT *,
       product(1 - returned / at_risk) OVER (PARTITION BY app_short ORDER BY duration_days)
           AS survival
FROM durations
