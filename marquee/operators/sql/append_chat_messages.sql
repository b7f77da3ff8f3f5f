SELECT chat_id, user_id, session_id, role, message, coalesce(movie_ids, []::BIGINT[]) AS movie_ids, created_at
FROM (SELECT DISTINCT * FROM chat_messages)
