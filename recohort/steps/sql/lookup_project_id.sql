-- uses: resolve_app_codes
SELECT f.app_short, customer_user_id, title, platform, project_id, status
FROM feed_rows f
JOIN resolve_app_codes c ON c.app_short IS NOT DISTINCT FROM f.app_short
