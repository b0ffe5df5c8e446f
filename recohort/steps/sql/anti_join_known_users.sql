-- uses: project_rename
SELECT * FROM project_rename links
ANTI JOIN users a ON a.user_id = links.user_id
ANTI JOIN users b ON b.player_id = links.player_id
