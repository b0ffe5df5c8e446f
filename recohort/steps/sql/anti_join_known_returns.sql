-- uses: lost_candidates, normal_reinstalls
SELECT user_id, app_short, * EXCLUDE (user_id, app_short)
FROM lost_candidates
ANTI JOIN normal_reinstalls USING (user_id, app_short)
