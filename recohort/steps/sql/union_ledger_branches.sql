-- uses: attribution_ledger
SELECT COLUMNS(lambda name: name NOT LIKE '%_minus'),
       if(reinstall_type = 'install', NULL, row_number() OVER own_returns) AS return_number
FROM attribution_ledger
WINDOW own_returns AS (
    PARTITION BY app_short, user_id, reinstall_type = 'install' ORDER BY install_date
)
