WITH r AS (
  SELECT DISTINCT request_id, route, body, model_output FROM api_requests
  WHERE route IN ('GET /ai/predict', 'POST /ai/demo-predict') AND status = 200 AND model_output IS NOT NULL
    AND json_valid(body) AND json_type(body) = 'OBJECT'
),
ids AS (
  SELECT request_id, model_output,
         CASE WHEN route = 'GET /ai/predict' AND json_type(body, '$.movie_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.movie_id')::BIGINT
              WHEN route = 'POST /ai/demo-predict' AND json_type(body, '$.movieId') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.movieId')::BIGINT END AS movie_id
  FROM r
),
t AS (SELECT request_id, movie_id, regexp_replace(model_output, '^\s+|\s+$', '', 'g') AS t FROM ids),
b AS (
  SELECT *, CASE WHEN NOT starts_with(t, '```') THEN t
                 WHEN strpos(t, chr(10)) = 0 THEN NULL
                 ELSE regexp_replace(
                        CASE WHEN strpos(t[strpos(t, chr(10)) + 1:], '```') > 0
                             THEN regexp_extract(t[strpos(t, chr(10)) + 1:], '(?s)^(.*)```', 1)
                             ELSE t[strpos(t, chr(10)) + 1:] END, '^\s+|\s+$', '', 'g') END AS ans
  FROM t
),
v AS (SELECT *, coalesce(json_valid(ans), false) AS ok FROM b),
p AS (SELECT *, CASE WHEN ok AND json_type(CASE WHEN ok THEN ans END) = 'OBJECT' THEN true ELSE false END AS parsed FROM v),
q AS (SELECT *, CASE WHEN parsed THEN ans END AS pb FROM p),
predictions AS (
SELECT q.request_id, q.movie_id, m.title, q.parsed,
  CASE WHEN parsed THEN CASE WHEN json_type(pb, '$.prediction') = 'VARCHAR' THEN json_extract_string(pb, '$.prediction') END ELSE 'MAYBE' END AS prediction,
  CASE WHEN parsed THEN CASE WHEN json_type(pb, '$.confidence') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(pb, '$.confidence') AS INT) END ELSE 5 END AS confidence,
  CASE WHEN parsed THEN CASE WHEN json_type(pb, '$.match_percentage') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(pb, '$.match_percentage') AS INT) END ELSE 50 END AS match_percentage,
  CASE WHEN parsed THEN CASE WHEN json_type(pb, '$.reasoning') = 'VARCHAR' THEN json_extract_string(pb, '$.reasoning') END ELSE t END AS reasoning,
  CASE WHEN parsed THEN CASE WHEN json_type(pb, '$.pros') = 'ARRAY' THEN json_extract_string(pb, '$.pros[*]') END ELSE []::VARCHAR[] END AS pros,
  CASE WHEN parsed THEN CASE WHEN json_type(pb, '$.cons') = 'ARRAY' THEN json_extract_string(pb, '$.cons[*]') END ELSE []::VARCHAR[] END AS cons
FROM q JOIN (SELECT DISTINCT movie_id, title FROM movies) m USING (movie_id)
)
