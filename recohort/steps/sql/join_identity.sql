-- uses: lost_candidates
SELECT * EXCLUDE (id, app) FROM lost_candidates JOIN identities ON id = user_id
