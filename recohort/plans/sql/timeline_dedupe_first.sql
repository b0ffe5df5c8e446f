-- uses: return_timeline
SELECT * REPLACE (coalesce(lead(install_time) OVER sequence, TIMESTAMP '2023-12-01') AS switch_date)
FROM return_timeline
WINDOW sequence AS (
    PARTITION BY app_short, user_id
    ORDER BY install_time,
             list_position(['normal', 'hidden', 'lost', 're-engagement'], reinstall_type),
             media_source, country_code, last_active, install_date
)
