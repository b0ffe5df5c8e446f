-- uses: feed_rows, shown_countries, shown_channels
SELECT app_short, customer_user_id, country_code, media_source,
       coalesce(country, 'Other') AS shown_country, coalesce(channel, 'Other') AS shown_channel
FROM feed_rows
LEFT JOIN shown_countries ON country = country_code
LEFT JOIN shown_channels ON channel = media_source
