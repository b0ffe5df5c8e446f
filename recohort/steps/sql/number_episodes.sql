-- uses: return_timeline
SELECT *, row_number() OVER (PARTITION BY app_short, user_id ORDER BY install_date) AS return_number
FROM return_timeline
