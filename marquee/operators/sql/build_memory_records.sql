WITH cur AS (
  SELECT ref_id AS chat_id, arg_max(embedding, (embedded_at, vector_id)) AS embedding
  FROM (SELECT DISTINCT * FROM vectors)
  WHERE namespace = 'memories' AND embedding IS NOT NULL AND len(embedding) = 32
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
  GROUP BY ALL
)
SELECT c.chat_id, c.user_id, c.session_id, c.role, c.created_at, left(coalesce(c.message, ''), 500) AS excerpt, cur.embedding
FROM (SELECT DISTINCT * FROM chat_messages) c JOIN cur USING (chat_id)
