SELECT DISTINCT *, coalesce(lead(install_time) OVER sequence, TIMESTAMP '2023-12-01') AS switch_date
FROM reengagements_direct
WINDOW sequence AS (
    PARTITION BY app_short, user_id
    ORDER BY install_time, media_source, country_code, last_active, install_date
)
