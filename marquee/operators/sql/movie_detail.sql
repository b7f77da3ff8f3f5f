WITH m AS (SELECT DISTINCT * FROM movies),
g AS (
  SELECT l.movie_id, string_agg(g.genre_name, ', ' ORDER BY g.genre_name COLLATE "C") AS genres
  FROM (SELECT DISTINCT movie_id, genre_id FROM movie_genres) l JOIN genres g USING (genre_id) GROUP BY l.movie_id
),
o AS (
  SELECT movie_id, list({'streaming_service_id': streaming_service_id, 'streaming_url': streaming_url}
                        ORDER BY streaming_service_id, streaming_url COLLATE "C") AS offers
  FROM (SELECT DISTINCT movie_id, streaming_service_id, streaming_url FROM movie_streaming) GROUP BY movie_id
)
SELECT m.movie_id, m.title, m.overview, m.runtime, m.language, m.country, m.age_rating,
       m.average_rating::DOUBLE AS average_rating, m.popularity_score::DOUBLE AS popularity_score, m.poster_url,
       m.release_year, coalesce(g.genres, '') AS genres, coalesce(o.offers, []) AS offers
FROM m LEFT JOIN g USING (movie_id) LEFT JOIN o USING (movie_id)
