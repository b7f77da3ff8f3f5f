SELECT user_id, session_id, r.chat_id, r.message, r.created_at
FROM (
  SELECT user_id, session_id,
         arg_max({'chat_id': chat_id, 'message': message, 'created_at': created_at}, (created_at, chat_id)) AS r
  FROM (SELECT DISTINCT * FROM chat_messages WHERE user_id IS NOT NULL AND role = 'user')
  GROUP BY ALL
)
