-- uses: eligible_candidates, credited_players
WITH seen AS (
    SELECT app_short, user_id, install_date, revenue_usd,
           if(created < switch_date, CAST(created AS DATE) - CAST(install_time AS DATE), NULL)
               AS age,
           created BETWEEN install_time AND switch_date AS in_episode
    FROM eligible_candidates
    JOIN credited_players USING (app_short, user_id)
    LEFT JOIN purchases USING (app_short, player_id)
)
SELECT app_short, user_id, install_date,
       sum(revenue_usd) FILTER (age BETWEEN 0 AND 7) AS revenue_7,
       sum(revenue_usd) FILTER (age BETWEEN 0 AND 30) AS revenue_30,
       sum(revenue_usd) FILTER (age BETWEEN 0 AND 90) AS revenue_90,
       sum(revenue_usd) FILTER (age BETWEEN 0 AND 180) AS revenue_180,
       sum(revenue_usd) FILTER (age BETWEEN 0 AND 365) AS revenue_365,
       sum(revenue_usd) FILTER (in_episode) AS revenue_all
FROM seen
GROUP BY ALL
