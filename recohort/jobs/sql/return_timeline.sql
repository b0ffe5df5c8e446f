-- uses: all_returns, run_midnight
WITH sequenced AS (
    SELECT *, row_number() OVER sequence AS place, lead(install_time) OVER sequence AS next_time
    FROM all_returns
    WINDOW sequence AS (
        PARTITION BY app_short, user_id
        ORDER BY install_time, precedence, media_source, country_code, last_active, install_date
    )
)
SELECT DISTINCT ON (app_short, user_id, install_date)
       * EXCLUDE (reinstall_type, precedence, place, next_time),
       coalesce(next_time, (FROM run_midnight)) AS switch_date,
       reinstall_type
FROM sequenced
ORDER BY place
