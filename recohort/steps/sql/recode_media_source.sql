-- uses: feed_rows
SELECT app_short, customer_user_id, media_source,
       if(media_source = 'restricted', 'Facebook Ads', media_source) AS channel
FROM feed_rows
