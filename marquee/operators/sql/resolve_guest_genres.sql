WITH r AS (
  SELECT DISTINCT request_id, route, body FROM api_requests
  WHERE route IN ('POST /recommendations/demo', 'POST /ai/demo-predict') AND json_valid(body) AND json_type(body) = 'OBJECT'
),
names AS (
  SELECT request_id, unnest(json_extract_string(
           CASE WHEN route = 'POST /ai/demo-predict' THEN json_extract(body, '$.preferences') ELSE body::JSON END,
           '$.favoriteGenres[*]')) AS genre_name
  FROM r
)
SELECT DISTINCT n.request_id, g.genre_id, g.genre_name FROM names n JOIN genres g USING (genre_name)
