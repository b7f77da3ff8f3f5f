WITH req AS (
  SELECT DISTINCT request_id, received_at, body FROM api_requests
  WHERE route = 'POST /ratings' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.User_id') IN ('BIGINT', 'UBIGINT') AND json_type(body, '$.Movie_id') IN ('BIGINT', 'UBIGINT')
),
subs AS (
  SELECT request_id, received_at, json_extract(body, '$.User_id')::BIGINT AS user_id,
         json_extract(body, '$.Movie_id')::BIGINT AS movie_id,
         CASE WHEN json_type(body, '$.Score') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.Score')::BIGINT
              WHEN json_type(body, '$.Score') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.Score'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.Score') AS BIGINT) END AS score
  FROM req
),
valid AS (SELECT * FROM subs WHERE score BETWEEN 1 AND 10),
pair AS (
  SELECT user_id, movie_id, arg_max(score, (received_at, request_id))::INT AS score,
         min((received_at, request_id)) AS first
  FROM valid GROUP BY ALL
),
base AS (SELECT coalesce(max(rating_id), 0) AS b FROM ratings)
SELECT r.rating_id, r.user_id, r.movie_id, coalesce(p.score, r.score) AS score, r.rated_at
FROM ratings r LEFT JOIN pair p USING (user_id, movie_id)
UNION ALL
SELECT (SELECT b FROM base) + row_number() OVER (ORDER BY p.first), p.user_id, p.movie_id, p.score,
       struct_extract(p.first, 1)
FROM pair p WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = p.user_id AND r.movie_id = p.movie_id)
