WITH m AS (SELECT DISTINCT * FROM movies),
g AS (
  SELECT l.movie_id, string_agg(g.genre_name, ', ' ORDER BY g.genre_name COLLATE "C") AS genres
  FROM (SELECT DISTINCT movie_id, genre_id FROM movie_genres) l JOIN genres g USING (genre_id) GROUP BY l.movie_id
),
f AS (SELECT DISTINCT ON (movie_id) movie_id, media_franchise, sequel_franchise FROM franchises ORDER BY movie_id, franchise_id)
SELECT m.movie_id, m.title, CASE WHEN coalesce(m.overview, '') = '' THEN 'No overview available' ELSE m.overview END AS overview,
       m.runtime, m.language, m.age_rating,
       CASE WHEN m.average_rating = 0 THEN NULL ELSE m.average_rating::DOUBLE END AS average_rating,
       CASE WHEN m.popularity_score = 0 THEN NULL ELSE m.popularity_score::DOUBLE END AS popularity_score,
       m.release_year, coalesce(g.genres, '') AS genres, f.media_franchise, f.sequel_franchise
FROM m LEFT JOIN g USING (movie_id) LEFT JOIN f USING (movie_id)
