-- The recount is the report over install records and credited players without their repeats.
-- uses: cohort_report
WITH single_records AS (SELECT DISTINCT * FROM counted_install_records),
single_players AS (SELECT DISTINCT * FROM credited_players),
recounted AS (
    WITH counted_install_records AS (FROM single_records),
         credited_players AS (FROM single_players),
         install_revenue AS ({install_revenue}),
         candidate_revenue AS ({candidate_revenue}),
         reinstall_revenue AS ({reinstall_revenue}),
         attribution_ledger AS ({attribution_ledger}),
         grouped_ledger AS ({grouped_ledger})
    FROM ({cohort_report})
)
SELECT app_short, install_month, first_install_month, country_code, media_source,
       install_type, reinstall_type,
       max(payers_all) FILTER (sign = 1) AS payers_all,
       max(revenue_all) FILTER (sign = 1) AS revenue_all,
       sum(sign * COLUMNS('^(payers|revenue)_.*')) AS 'extra_\0'
FROM (SELECT 1 AS sign, * FROM cohort_report UNION ALL SELECT -1, * FROM recounted)
GROUP BY ALL
