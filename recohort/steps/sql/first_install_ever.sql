-- uses: first_installs
SELECT app_short, user_id, install_datetime FROM first_installs
