-- uses: counted_install_records
SELECT app_short, user_id, install_date, country_code, media_source,
       sum(revenue_usd) FILTER (created < install_date + 7) AS revenue_7,
       sum(revenue_usd) FILTER (created < install_date + 30) AS revenue_30,
       sum(revenue_usd) FILTER (created < install_date + 90) AS revenue_90,
       sum(revenue_usd) FILTER (created < install_date + 180) AS revenue_180,
       sum(revenue_usd) FILTER (created < install_date + 365) AS revenue_365,
       sum(revenue_usd) AS revenue_all
FROM counted_install_records
LEFT JOIN purchases USING (app_short, player_id)
GROUP BY ALL
