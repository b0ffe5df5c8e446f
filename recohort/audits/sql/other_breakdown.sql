-- uses: attribution_ledger, shown_countries, shown_channels
SELECT dimension, value, reinstall_type, count(DISTINCT user_id) AS user_count,
       coalesce(sum(revenue_all), 0) AS revenue_all
FROM (
    SELECT 'country_code' AS dimension, country_code AS value, *
    FROM attribution_ledger ANTI JOIN shown_countries ON country = country_code
    UNION ALL
    SELECT 'media_source', media_source, *
    FROM attribution_ledger ANTI JOIN shown_channels ON channel = media_source
)
GROUP BY ALL
