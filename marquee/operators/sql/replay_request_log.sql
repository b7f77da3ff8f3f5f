WITH log AS (
  SELECT DISTINCT request_id, received_at, route, body FROM api_requests
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND route IN ('POST /history', 'POST /ratings', 'POST /preferences', 'DELETE /preferences', 'DELETE /users/data')
),
typed AS (
  SELECT (received_at, request_id) AS pos, received_at, route,
    CASE WHEN starts_with(route, 'POST') AND json_type(body, '$.User_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.User_id')::BIGINT
         WHEN starts_with(route, 'DELETE') AND json_type(body, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.user_id')::BIGINT END AS user_id,
    CASE WHEN json_type(body, '$.Movie_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.Movie_id')::BIGINT END AS movie_id,
    CASE WHEN json_type(body, '$.Score') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.Score')::BIGINT
         WHEN json_type(body, '$.Score') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.Score'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(body, '$.Score') AS BIGINT) END AS score
  FROM log
),
ev AS (
  SELECT * FROM typed WHERE user_id IS NOT NULL AND (route NOT IN ('POST /history', 'POST /ratings') OR movie_id IS NOT NULL)
    AND (route <> 'POST /ratings' OR score BETWEEN 1 AND 10)
),
live AS (
  SELECT e.* FROM ev e WHERE NOT EXISTS (SELECT 1 FROM ev x WHERE x.user_id = e.user_id AND x.pos > e.pos
    AND (x.route = 'DELETE /users/data' OR (x.route = 'DELETE /preferences' AND e.route = 'POST /preferences')))
),
p AS (
  SELECT user_id FROM (SELECT DISTINCT * FROM user_preferences)
  WHERE user_id NOT IN (SELECT user_id FROM ev WHERE starts_with(route, 'DELETE'))
  UNION ALL SELECT user_id FROM live WHERE route = 'POST /preferences'
),
w AS (
  SELECT user_id, watched_date FROM (SELECT DISTINCT * FROM watch_history)
  WHERE user_id NOT IN (SELECT user_id FROM ev WHERE route = 'DELETE /users/data')
  UNION ALL SELECT user_id, received_at FROM live WHERE route = 'POST /history'
),
sent AS (SELECT user_id, movie_id, arg_max(score, pos) AS score FROM live WHERE route = 'POST /ratings' GROUP BY ALL),
kept AS (
  SELECT * FROM (SELECT DISTINCT * FROM ratings) WHERE user_id NOT IN (SELECT user_id FROM ev WHERE route = 'DELETE /users/data')
),
r AS (SELECT user_id, coalesce(s.score, k.score) AS score FROM kept k FULL JOIN sent s USING (user_id, movie_id)),
ids AS (
  SELECT user_id FROM user_preferences UNION SELECT user_id FROM watch_history UNION SELECT user_id FROM ratings
  UNION SELECT user_id FROM ev
)
SELECT i.user_id, coalesce(np, 0) AS preferences, coalesce(nw, 0) AS watches, coalesce(nr, 0) AS ratings,
  coalesce(total, 0)::BIGINT AS score_total, last_watched
FROM ids i
LEFT JOIN (SELECT user_id, count(*) AS np FROM p GROUP BY 1) USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS nw, max(watched_date) AS last_watched FROM w GROUP BY 1) USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS nr, sum(score) AS total FROM r GROUP BY 1) USING (user_id)
