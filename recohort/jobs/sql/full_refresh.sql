-- The report brings the lost reinstalls and the timeline with it.
-- uses: reinstall_intervals, reengagement_intervals, cohort_report
WITH names AS (
    SELECT unnest([
        'reinstall_intervals', 'reengagement_intervals', 'lost_reinstalls', 'return_timeline',
        'cohort_report'
    ]) AS table_name
),
contents (table_name, app_short, day) AS (
    SELECT 'reinstall_intervals', app_short, install_date FROM reinstall_intervals
    UNION ALL SELECT 'reengagement_intervals', app_short, install_date FROM reengagement_intervals
    UNION ALL SELECT 'lost_reinstalls', app_short, install_date FROM lost_reinstalls
    UNION ALL SELECT 'return_timeline', app_short, install_date FROM return_timeline
    UNION ALL SELECT 'cohort_report', app_short, install_month FROM cohort_report
)
SELECT names.table_name, count(contents.table_name) AS row_count,
       count(DISTINCT app_short) AS app_count, min(day) AS first_day, max(day) AS last_day
FROM names
LEFT JOIN contents ON contents.table_name = names.table_name
GROUP BY ALL
