-- Every raw row of the three feeds, with its times as read.
WITH raw AS (
    SELECT 'paid' AS feed, *, install_time AS return_text FROM paid_reinstalls
    UNION ALL BY NAME
    SELECT 'organic' AS feed, *, install_time AS return_text FROM organic_reinstalls
    UNION ALL BY NAME
    SELECT 'retargeting' AS feed, *, event_time AS return_text FROM retargeting_conversions
),
readable AS (
    SELECT DISTINCT text, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS moment
    FROM (SELECT unnest([return_text, event_time]) AS text FROM raw)
    WHERE strftime(moment, '%Y-%m-%d %H:%M:%S') = text AND year(moment) > 0
)
SELECT raw.*, back.moment AS returned_at, logged.moment AS logged_at
FROM raw
LEFT JOIN readable back ON back.text = raw.return_text
LEFT JOIN readable logged ON logged.text = raw.event_time
