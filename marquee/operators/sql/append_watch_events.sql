WITH stored AS (SELECT DISTINCT * FROM watch_history),
req AS (
  SELECT DISTINCT request_id, received_at, body FROM api_requests
  WHERE route = 'POST /history' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.User_id') IN ('BIGINT', 'UBIGINT') AND json_type(body, '$.Movie_id') IN ('BIGINT', 'UBIGINT')
),
base AS (SELECT coalesce(max(watchhistory_id), 0) AS b FROM stored)
SELECT watchhistory_id, user_id, movie_id, watched_date FROM stored
UNION ALL
SELECT (SELECT b FROM base) + row_number() OVER (ORDER BY received_at, request_id),
       json_extract(body, '$.User_id')::BIGINT, json_extract(body, '$.Movie_id')::BIGINT, received_at
FROM req
