WITH e AS (
  SELECT DISTINCT json_extract(body, '$.user_id')::BIGINT AS user_id FROM api_requests
  WHERE route = 'DELETE /users/data' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.user_id') IN ('BIGINT', 'UBIGINT')
)
SELECT e.user_id,
  (SELECT count(*) FROM user_preferences p WHERE p.user_id = e.user_id) AS removed_preferences,
  (SELECT count(*) FROM watch_history w WHERE w.user_id = e.user_id) AS removed_watches,
  (SELECT count(*) FROM ratings r WHERE r.user_id = e.user_id) AS removed_ratings,
  0::BIGINT AS remaining_preferences, 0::BIGINT AS remaining_watches, 0::BIGINT AS remaining_ratings
FROM e
