-- uses: player_touches
WITH shares AS (
    SELECT app_short, media_source, purchase, revenue_usd,
           1 / count(*) OVER (PARTITION BY purchase) AS share
    FROM (SELECT *, row_number() OVER () AS purchase FROM purchases WHERE revenue_usd IS NOT NULL)
    JOIN player_touches USING (app_short, player_id)
    WHERE touched_at BETWEEN CAST(created AS DATE) - 365 AND created
)
SELECT app_short, media_source, count(DISTINCT purchase) AS assisted_purchases,
       sum(share) AS purchase_credit, sum(share * revenue_usd) AS revenue
FROM shares
GROUP BY ALL
