-- uses: reinstall_revenue
WITH cells AS (
    SELECT app_short,
           if(first_media_source = 'restricted', 'Facebook Ads', first_media_source)
               AS from_channel,
           media_source AS to_channel, count(*) AS return_count,
           count(DISTINCT user_id) AS user_count, coalesce(sum(revenue_all), 0) AS revenue_all
    FROM reinstall_revenue
    WHERE reinstall_type <> 'lost'
    GROUP BY ALL
)
SELECT *,
       return_count / sum(return_count) OVER (PARTITION BY app_short, from_channel) AS return_share
FROM cells
