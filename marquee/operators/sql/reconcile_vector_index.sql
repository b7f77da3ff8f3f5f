WITH gone AS (
  SELECT DISTINCT json_extract(body, '$.user_id')::BIGINT AS user_id, json_extract_string(body, '$.session_id') AS session_id
  FROM api_requests
  WHERE route = 'DELETE /assistant/session' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.user_id') IN ('BIGINT', 'UBIGINT') AND json_type(body, '$.session_id') = 'VARCHAR'
),
needed AS (
  SELECT 'movies' AS namespace, movie_id AS ref_id FROM movies
  UNION
  SELECT 'memories', chat_id FROM chat_messages c WHERE user_id IS NOT NULL AND message <> ''
    AND NOT EXISTS (SELECT 1 FROM gone g WHERE g.user_id = c.user_id AND g.session_id = c.session_id)
),
held AS (
  SELECT namespace, ref_id, count(DISTINCT vector_id) AS records,
    coalesce(bool_or(embedding IS NOT NULL AND len(embedding) = 32 AND len(list_filter(embedding, lambda x: x <> 0)) > 0), false) AS usable
  FROM vectors WHERE namespace IN ('movies', 'memories') GROUP BY ALL
)
SELECT namespace, ref_id,
  CASE WHEN needed_id IS NULL THEN 'delete' WHEN coalesce(usable, false) THEN 'keep' ELSE 'embed' END AS action,
  coalesce(records, 0) - CASE WHEN needed_id IS NOT NULL AND coalesce(usable, false) THEN 1 ELSE 0 END AS obsolete
FROM (SELECT *, ref_id AS needed_id FROM needed) FULL JOIN held USING (namespace, ref_id)
