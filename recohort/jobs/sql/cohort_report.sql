-- uses: grouped_ledger
SELECT app_short, install_month, first_install_month, country_code, media_source,
       install_type, reinstall_type,
       count(DISTINCT user_id) FILTER (reinstall_type <> 'hidden') AS installs,
       count(DISTINCT if(COLUMNS('^revenue_([^_]+)$') > 0, user_id, NULL)) AS 'payers_\1',
       coalesce(sum(COLUMNS('^revenue_[^_]+$')), 0) AS '\0',
       count(DISTINCT if(COLUMNS('^revenue_(.+)_after_r_minus$') > 0, user_id, NULL))
           AS 'payers_\1_minus',
       coalesce(sum(COLUMNS('^revenue_.+_minus$')), 0) AS '\0'
FROM grouped_ledger
GROUP BY ALL
