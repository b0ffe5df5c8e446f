-- uses: feed_rows
SELECT feed,
       if(feed = 'organic', 'organic', 'paid') AS traffic,
       app_short,
       customer_user_id AS user_id,
       CAST(returned_at AS DATE) AS install_date,
       returned_at AS install_time,
       logged_at AS event_time,
       country_code, media_source, month
FROM feed_rows
WHERE feed <> 'retargeting'
   OR (retargeting_conversion_type = 'reattribution' AND event_name = 'install')
