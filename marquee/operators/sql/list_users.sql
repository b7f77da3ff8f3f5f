SELECT user_id, username, email FROM users
