-- uses: cohort_report
SELECT app_short, install_month, first_install_month, country_code, media_source,
       install_type, reinstall_type,
       CAST(COLUMNS('^(installs|payers_[^_]+)$') AS INTEGER), COLUMNS('^revenue_[^_]+$'),
       CAST(COLUMNS('^payers_.+_minus$') AS INTEGER), COLUMNS('^revenue_.+_minus$')
FROM cohort_report
