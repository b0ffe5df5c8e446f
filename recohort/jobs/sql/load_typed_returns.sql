WITH measured AS (
    SELECT *,
           CASE WHEN length(rtrim(app_short, ' ')) > 256 THEN 'app_short'
                WHEN length(rtrim(user_id, ' ')) > 256 THEN 'user_id'
                WHEN length(rtrim(country_code, ' ')) > 2 THEN 'country_code'
                WHEN length(rtrim(media_source, ' ')) > 256 THEN 'media_source'
           END AS rejected_column
    FROM (
        SELECT 'hidden_reinstalls' AS source_table, * FROM hidden_reinstalls
        UNION ALL SELECT 'reengagements_attributed', * FROM reengagements_attributed
        UNION ALL SELECT 'reengagements_direct', * FROM reengagements_direct
    )
)
SELECT * FROM measured WHERE rejected_column IS NOT NULL
UNION ALL
SELECT * REPLACE (
    left(app_short, 256) AS app_short, left(user_id, 256) AS user_id,
    left(country_code, 2) AS country_code, left(media_source, 256) AS media_source
)
FROM measured WHERE rejected_column IS NULL
