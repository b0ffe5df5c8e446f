-- uses: eligible_candidates, absence_buckets
SELECT app_short, user_id, install_date, install_time, switch_date, country_code,
       if(media_source = 'restricted', 'Facebook Ads', media_source) AS media_source,
       reinstall_type, days_away, bucket AS install_type, first_install_time, first_media_source,
       row_number() OVER (PARTITION BY app_short, user_id ORDER BY install_date) AS return_number
FROM eligible_candidates
LEFT JOIN absence_buckets ON days_away BETWEEN least_days AND most_days
WHERE days_away >= 30 OR reinstall_type = 'lost'
