-- uses: return_timeline, first_installs
SELECT t.*, f.install_datetime AS first_install_time, f.media_source AS first_media_source,
       f.user_id IS NOT NULL AS has_install
FROM return_timeline t
LEFT JOIN first_installs f ON f.app_short = t.app_short AND f.user_id = t.user_id
