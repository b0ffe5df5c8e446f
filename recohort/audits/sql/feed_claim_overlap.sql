-- uses: usable_events
WITH winners AS (
    SELECT DISTINCT ON (app_short, user_id, install_date)
           app_short, user_id, install_date, install_time AS won_at, media_source AS winner
    FROM usable_events
    ORDER BY install_time, media_source
)
SELECT app_short, winner, media_source AS rival,
       count(DISTINCT (user_id, install_date)) AS contested_returns,
       count(DISTINCT (user_id, install_date)) FILTER (install_time = won_at) AS tied_returns
FROM usable_events
JOIN winners USING (app_short, user_id, install_date)
WHERE media_source IS DISTINCT FROM winner
GROUP BY ALL
