-- uses: usable_events, linked_purchases
SELECT *
FROM (
    SELECT DISTINCT app_short, user_id, install_time, media_source
    FROM usable_events
    WHERE feed = 'paid'
)
JOIN linked_purchases USING (app_short, user_id)
WHERE created >= install_time AND created < CAST(install_time AS DATE) + 8
