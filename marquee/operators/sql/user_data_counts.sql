SELECT u.user_id,
  (SELECT count(*) FROM user_preferences p WHERE p.user_id = u.user_id) AS preferences,
  (SELECT count(DISTINCT watchhistory_id) FROM watch_history w WHERE w.user_id = u.user_id) AS watches,
  (SELECT count(*) FROM ratings r WHERE r.user_id = u.user_id) AS ratings
FROM users u
