SELECT user_id, session_id, pos::INT AS pos, chat_id, role, message, coalesce(movie_ids, []::BIGINT[]) AS movie_ids, created_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, session_id ORDER BY created_at, chat_id) AS pos
  FROM (SELECT DISTINCT * FROM chat_messages WHERE user_id IS NOT NULL)
) WHERE pos <= 20
