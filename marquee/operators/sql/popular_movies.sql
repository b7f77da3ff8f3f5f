WITH m AS (SELECT DISTINCT * FROM movies),
top AS (
  SELECT *, row_number() OVER (ORDER BY popularity_score DESC NULLS FIRST, average_rating DESC NULLS FIRST,
                               movie_id) AS rank
  FROM m
),
g AS (
  SELECT l.movie_id, string_agg(g.genre_name, ', ' ORDER BY g.genre_name COLLATE "C") AS genres
  FROM (SELECT DISTINCT movie_id, genre_id FROM movie_genres) l JOIN genres g USING (genre_id)
  GROUP BY l.movie_id
)
SELECT rank::INT AS rank, movie_id, title, popularity_score::DOUBLE AS popularity_score,
       CASE WHEN average_rating = 0 THEN NULL ELSE average_rating::DOUBLE END AS average_rating,
       coalesce(g.genres, '') AS genres, 0.5 AS similarity_score, 'Popular Movies' AS source, 0.5 AS weight
FROM top LEFT JOIN g USING (movie_id)
WHERE rank <= 10
