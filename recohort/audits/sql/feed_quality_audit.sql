-- uses: feed_rows
SELECT feed, month,
       count(*) AS row_count,
       count(*) - count(DISTINCT feed_rows) AS repeated_rows,
       count(*) FILTER (coalesce(customer_user_id, '') = '') AS no_user,
       count(*) FILTER (project_id IS NULL) AS unknown_app,
       count(*) FILTER (returned_at IS NULL) AS bad_time,
       count(*) FILTER (month <> date_trunc('month', returned_at)) AS wrong_month,
       count(*) FILTER (CAST(logged_at AS DATE) > CAST(returned_at AS DATE)) AS late_rows,
       max(CAST(logged_at AS DATE) - CAST(returned_at AS DATE)) AS max_delay_days
FROM feed_rows
LEFT JOIN app_registry USING (app_short)
GROUP BY ALL
