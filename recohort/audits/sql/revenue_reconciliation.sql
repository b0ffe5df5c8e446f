-- uses: counted_install_records, eligible_returns, credited_players
WITH claimed AS (
    SELECT *,
           (SELECT count(*) FROM counted_install_records c
            WHERE c.app_short = p.app_short AND c.player_id = p.player_id) AS installs,
           (SELECT count(*) FROM eligible_returns JOIN credited_players c USING (app_short, user_id)
            WHERE c.app_short = p.app_short AND c.player_id = p.player_id
              AND p.created BETWEEN install_time AND switch_date) AS returns
    FROM purchases p
)
SELECT app_short, CAST(date_trunc('month', created) AS DATE) AS purchase_month,
       count(*) AS purchase_rows,
       coalesce(sum(revenue_usd), 0) AS booked,
       coalesce(sum(revenue_usd) FILTER (installs > 0 AND returns = 0), 0) AS install_only,
       coalesce(sum(revenue_usd) FILTER (installs = 0 AND returns > 0), 0) AS return_only,
       coalesce(sum(revenue_usd) FILTER (installs > 0 AND returns > 0), 0) AS credited_both,
       coalesce(sum(revenue_usd) FILTER (installs + returns = 0), 0) AS uncredited,
       coalesce(sum(revenue_usd * installs), 0) AS install_credit,
       coalesce(sum(revenue_usd * returns), 0) AS return_credit
FROM claimed
GROUP BY ALL
