-- uses: feed_rows
SELECT feed, month,
       CASE WHEN app_short IS NULL THEN 'no_app'
            WHEN coalesce(customer_user_id, '') = '' THEN 'no_user'
            WHEN logged_at IS NULL OR returned_at IS NULL THEN 'bad_time'
            ELSE 'loaded'
       END AS status,
       count(*) AS row_count, min(logged_at) AS first_event, max(logged_at) AS last_event
FROM feed_rows
WHERE month BETWEEN DATE '2021-01-01' AND DATE '2023-10-01'
GROUP BY ALL
