WITH c AS (SELECT DISTINCT * FROM chat_messages WHERE user_id IS NOT NULL),
s AS (
  SELECT user_id, session_id, min(created_at) AS started_at, max(created_at) AS last_at,
         count(DISTINCT chat_id) AS messages,
         (arg_min({'m': message}, (created_at, chat_id)) FILTER (WHERE role = 'user')).m AS first_message
  FROM c GROUP BY ALL
)
SELECT user_id, rank::INT AS rank, session_id, started_at, last_at, messages, first_message FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_at DESC, session_id COLLATE "C") AS rank FROM s
) WHERE rank <= 10
