-- include: _predictions
, log AS (
  SELECT DISTINCT request_id, received_at, route, body FROM api_requests
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
asked AS (
  SELECT request_id, json_extract(body, '$.user_id')::BIGINT AS user_id, received_at AS predicted_at FROM log
  WHERE route = 'GET /ai/predict' AND json_type(body, '$.user_id') IN ('BIGINT', 'UBIGINT')
),
sent AS (
  SELECT request_id, received_at, route, json_extract(body, '$.User_id')::BIGINT AS user_id, json_extract(body, '$.Movie_id')::BIGINT AS movie_id,
    CASE WHEN json_type(body, '$.Score') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.Score')::BIGINT
         WHEN json_type(body, '$.Score') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.Score'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(body, '$.Score') AS BIGINT) END AS score
  FROM log WHERE route IN ('POST /history', 'POST /ratings')
    AND json_type(body, '$.User_id') IN ('BIGINT', 'UBIGINT') AND json_type(body, '$.Movie_id') IN ('BIGINT', 'UBIGINT')
),
views AS (
  SELECT user_id, movie_id, watched_date AS at FROM watch_history
  UNION ALL SELECT user_id, movie_id, received_at FROM sent WHERE route = 'POST /history'
),
rated AS (
  SELECT user_id, movie_id, rated_at AS at, 0 AS source, rating_id AS id, score FROM ratings WHERE score BETWEEN 1 AND 10
  UNION ALL SELECT user_id, movie_id, received_at, 1, request_id, score FROM sent WHERE route = 'POST /ratings' AND score BETWEEN 1 AND 10
)
SELECT a.request_id, a.user_id, x.movie_id, a.predicted_at, x.parsed, x.prediction, x.match_percentage,
  EXISTS (SELECT 1 FROM views v WHERE v.user_id = a.user_id AND v.movie_id = x.movie_id AND v.at <= a.predicted_at)
  OR EXISTS (SELECT 1 FROM rated r WHERE r.user_id = a.user_id AND r.movie_id = x.movie_id AND r.at <= a.predicted_at) AS known,
  (SELECT min(v.at) FROM views v WHERE v.user_id = a.user_id AND v.movie_id = x.movie_id AND v.at > a.predicted_at) AS watched_at,
  (SELECT arg_min(r.score, (r.at, r.source, r.id)) FROM rated r
   WHERE r.user_id = a.user_id AND r.movie_id = x.movie_id AND r.at > a.predicted_at)::INT AS score
FROM asked a JOIN predictions x USING (request_id)
