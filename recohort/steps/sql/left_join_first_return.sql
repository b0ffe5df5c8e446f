-- uses: attribution_ledger
SELECT app_short, user_id, install_date, country_code, media_source, COLUMNS('_minus$')
FROM attribution_ledger
WHERE reinstall_type = 'install'
