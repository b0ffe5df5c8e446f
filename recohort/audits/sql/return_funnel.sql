-- uses: reinstall_events, report_apps, normal_reinstalls, lost_reinstalls, eligible_returns
WITH returns AS (
    SELECT app_short, user_id, install_date, count(*) AS events
    FROM reinstall_events
    SEMI JOIN report_apps USING (app_short)
    WHERE install_date BETWEEN DATE '2021-01-01' AND DATE '2023-10-31'
    GROUP BY ALL
),
normal AS (SELECT DISTINCT app_short, user_id, install_date, 1 AS is_normal FROM normal_reinstalls),
lost AS (SELECT DISTINCT app_short, user_id, install_date, 1 AS is_lost FROM lost_reinstalls),
reported AS (
    SELECT app_short, user_id, install_date, 1 AS is_reported
    FROM eligible_returns
    WHERE reinstall_type <> 'hidden'
)
SELECT app_short, CAST(date_trunc('month', install_date) AS DATE) AS return_month,
       CAST(sum(events) AS BIGINT) AS event_count,
       count(user_id) AS return_count,
       count(is_normal) AS normal_count,
       count(is_lost) AS lost_count,
       count(user_id) - count(is_normal) - count(is_lost) AS unclassified_count,
       count(is_reported) AS reported_count
FROM returns
NATURAL LEFT JOIN normal
NATURAL LEFT JOIN lost
NATURAL LEFT JOIN reported
GROUP BY ALL
