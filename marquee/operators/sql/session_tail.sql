SELECT session_id, (row_number() OVER (PARTITION BY session_id ORDER BY created_at, chat_id))::INT AS pos,
       chat_id, role, message, created_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY created_at DESC, chat_id DESC) AS back
  FROM (SELECT DISTINCT * FROM chat_messages WHERE user_id IS NULL)
) WHERE back <= 10
