-- include: _search
, answers AS (
  SELECT DISTINCT request_id, model_output FROM api_requests
  WHERE route = 'POST /assistant/ask' AND status = 200 AND model_output IS NOT NULL
    AND request_id IN (SELECT request_id FROM search)
),
t1 AS (SELECT request_id, regexp_replace(model_output, '^\s+|\s+$', '', 'g') AS t FROM answers),
t2 AS (SELECT request_id, CASE WHEN starts_with(t, '```json') THEN t[8:] ELSE t END AS t FROM t1),
t3 AS (SELECT request_id, CASE WHEN starts_with(t, '```') THEN t[4:] ELSE t END AS t FROM t2),
t4 AS (SELECT request_id, regexp_replace(CASE WHEN ends_with(t, '```') THEN t[:-4] ELSE t END, '^\s+|\s+$', '', 'g') AS t FROM t3),
obj AS (SELECT request_id, t FROM t4 WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
sel AS (
  SELECT request_id, unnest(json_extract(t, '$.selected_movie_ids[*]'))::BIGINT AS movie_id FROM obj
  WHERE json_type(t, '$.selected_movie_ids') = 'ARRAY'
  UNION
  SELECT o.request_id, s.movie_id FROM obj o JOIN search s USING (request_id)
  WHERE json_type(o.t, '$.selected_movie_ids') IS NULL AND s.rank <= 5
)
SELECT h.request_id, h.rank, h.movie_id FROM hydrated h JOIN (SELECT DISTINCT * FROM sel) s USING (request_id, movie_id)
