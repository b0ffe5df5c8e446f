SELECT app_short, user_id, install_datetime FROM users
