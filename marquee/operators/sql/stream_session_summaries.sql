SELECT user_id, session_id, min(created_at) AS started_at, max(created_at) AS last_at,
       count(DISTINCT chat_id) AS messages,
       (arg_min({'m': message}, (created_at, chat_id)) FILTER (WHERE role = 'user')).m AS first_message
FROM (SELECT DISTINCT * FROM chat_messages WHERE user_id IS NOT NULL)
GROUP BY ALL
