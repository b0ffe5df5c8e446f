-- uses: reinstall_events
SELECT app_short, install_date AS return_date,
       if(media_source = 'restricted', 'Facebook Ads', media_source) AS media_source,
       count(*) AS event_count, count(*) FILTER (feed <> 'organic') AS paid_events,
       count(DISTINCT user_id) AS user_count
FROM reinstall_events
WHERE install_time IS NOT NULL
GROUP BY ALL
