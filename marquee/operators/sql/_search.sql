WITH cur AS (
  SELECT namespace, ref_id, arg_max(embedding, (embedded_at, vector_id)) AS e
  FROM (SELECT DISTINCT * FROM vectors)
  WHERE embedding IS NOT NULL AND len(embedding) = 32 AND len(list_filter(embedding, lambda x: x <> 0)) > 0
  GROUP BY ALL
),
q AS (
  SELECT c.ref_id AS request_id, c.e FROM cur c
  WHERE c.namespace = 'queries'
    AND c.ref_id IN (SELECT request_id FROM api_requests WHERE route = 'POST /assistant/ask' AND status = 200)
),
mv AS (SELECT ref_id AS movie_id, e FROM cur WHERE namespace = 'movies'),
search AS (
  SELECT request_id, rank, movie_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 10) DESC, movie_id) AS rank FROM (
      SELECT q.request_id, mv.movie_id,
             list_dot_product(q.e::DOUBLE[], mv.e::DOUBLE[]) / (sqrt(list_dot_product(q.e::DOUBLE[], q.e::DOUBLE[]))
               * sqrt(list_dot_product(mv.e::DOUBLE[], mv.e::DOUBLE[]))) AS score
      FROM q, mv)
  ) WHERE rank <= 10
),
g AS (
  SELECT l.movie_id, string_agg(g.genre_name, ', ' ORDER BY g.genre_name COLLATE "C") AS genres
  FROM (SELECT DISTINCT movie_id, genre_id FROM movie_genres) l JOIN genres g USING (genre_id) GROUP BY l.movie_id
),
hydrated AS (
  SELECT s.request_id, s.rank::INT AS rank, s.movie_id, m.title, coalesce(m.overview, '') AS overview, m.release_year,
         m.age_rating, m.runtime, coalesce(g.genres, '') AS genres
  FROM search s JOIN (SELECT DISTINCT * FROM movies) m USING (movie_id) LEFT JOIN g USING (movie_id)
)
