-- uses: feed_rows
SELECT app_short, customer_user_id, event_time, logged_at FROM feed_rows
