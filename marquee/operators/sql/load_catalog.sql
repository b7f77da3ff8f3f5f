WITH m AS (SELECT DISTINCT * FROM movies),
g AS (
  SELECT l.movie_id, list(DISTINCT g.genre_name ORDER BY g.genre_name COLLATE "C") AS genres
  FROM movie_genres l JOIN genres g USING (genre_id) GROUP BY l.movie_id
),
f AS (SELECT movie_id, count(DISTINCT franchise_id) AS n FROM franchises GROUP BY movie_id)
SELECT m.movie_id, m.title, m.original_title, m.overview, m.runtime, m.language, m.country, m.age_rating,
       m.average_rating::DOUBLE AS average_rating, m.popularity_score::DOUBLE AS popularity_score, m.poster_url,
       m.release_year, m.audience_reception, coalesce(g.genres, []::VARCHAR[]) AS genres,
       coalesce(f.n, 0) AS franchise_count
FROM m LEFT JOIN g USING (movie_id) LEFT JOIN f USING (movie_id)
