WITH d AS (
  SELECT DISTINCT json_extract(body, '$.user_id')::BIGINT AS user_id, json_extract_string(body, '$.session_id') AS session_id
  FROM (SELECT DISTINCT * FROM api_requests)
  WHERE route = 'DELETE /assistant/session' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.user_id') IN ('BIGINT', 'UBIGINT') AND json_type(body, '$.session_id') = 'VARCHAR'
)
SELECT d.user_id, d.session_id,
  (SELECT count(DISTINCT c.chat_id) FROM chat_messages c WHERE c.user_id = d.user_id AND c.session_id = d.session_id) AS deleted
FROM d
