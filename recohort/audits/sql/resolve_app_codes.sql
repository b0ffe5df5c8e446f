-- uses: feed_rows
WITH codes AS (
    SELECT app_short, count(*) AS row_count,
           regexp_full_match(app_short, '[^_]*_[^_]*') AS well_formed
    FROM feed_rows
    GROUP BY app_short
),
parts AS (
    SELECT *, if(well_formed, split_part(app_short, '_', 1), NULL) AS title,
           if(well_formed, split_part(app_short, '_', 2), NULL) AS platform
    FROM codes
)
SELECT parts.app_short, title, platform, project_id,
       CASE WHEN project_id IS NOT NULL THEN 'resolved'
            WHEN well_formed THEN 'unknown'
            ELSE 'malformed'
       END AS status,
       row_count
FROM parts
LEFT JOIN app_registry USING (title, platform)
