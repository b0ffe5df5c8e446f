-- uses: normal_reinstalls
SELECT *, lead(install_time, 1, TIMESTAMP '2023-12-01') OVER sequence AS switch_date
FROM normal_reinstalls
WINDOW sequence AS (
    PARTITION BY app_short, user_id ORDER BY install_time, media_source, country_code, last_active
)
