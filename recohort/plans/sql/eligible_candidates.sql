-- The returns that count as reinstalls if their user was away for long enough.
-- uses: return_timeline, first_installs
SELECT t.*,
       CAST(t.install_time AS DATE) - CAST(t.last_active AS DATE) AS days_away,
       f.install_datetime AS first_install_time,
       f.media_source AS first_media_source
FROM return_timeline t
LEFT JOIN first_installs f ON f.app_short = t.app_short AND f.user_id = t.user_id
SEMI JOIN identities ON identities.app = t.app_short AND identities.id = t.user_id
WHERE CASE t.reinstall_type
          WHEN 'lost' THEN f.user_id IS NULL
          WHEN 're-engagement' THEN false
          ELSE f.install_datetime <= t.install_time
      END
