-- Ledger rows under the report's dimensions.
-- uses: attribution_ledger, shown_countries, shown_channels
SELECT l.* REPLACE (
           coalesce(country, 'Other') AS country_code, coalesce(channel, 'Other') AS media_source
       ),
       CAST(date_trunc('month', install_date) AS DATE) AS install_month
FROM attribution_ledger l
LEFT JOIN shown_countries ON country = l.country_code
LEFT JOIN shown_channels ON channel = l.media_source
