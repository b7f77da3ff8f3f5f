WITH seen AS (SELECT DISTINCT user_id, movie_id FROM watch_history WHERE movie_id IN (SELECT movie_id FROM movies)),
viewers AS (SELECT movie_id, count(*) AS n FROM seen GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS shared
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY ALL HAVING count(*) >= 5
),
scored AS (
  SELECT p.*, round(shared / sqrt(a.n::DOUBLE * b.n), 10) AS score
  FROM pairs p JOIN viewers a ON a.movie_id = p.movie_id JOIN viewers b ON b.movie_id = p.neighbor_id
)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, neighbor_id))::INT AS rank,
  neighbor_id, shared, score
FROM scored QUALIFY rank <= 20
