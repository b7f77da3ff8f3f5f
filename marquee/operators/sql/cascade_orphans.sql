SELECT 'movie_genres' AS table_name,
  count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies) OR genre_id NOT IN (SELECT genre_id FROM genres)) AS removed,
  count(*) FILTER (WHERE movie_id IN (SELECT movie_id FROM movies) AND genre_id IN (SELECT genre_id FROM genres)) AS kept
FROM movie_genres
UNION ALL
SELECT 'franchises', count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)),
  count(*) FILTER (WHERE movie_id IN (SELECT movie_id FROM movies)) FROM franchises
UNION ALL
SELECT 'ratings',
  count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies) OR user_id NOT IN (SELECT user_id FROM users)),
  count(*) FILTER (WHERE movie_id IN (SELECT movie_id FROM movies) AND user_id IN (SELECT user_id FROM users)) FROM ratings
UNION ALL
SELECT 'watch_history',
  count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies) OR user_id NOT IN (SELECT user_id FROM users)),
  count(*) FILTER (WHERE movie_id IN (SELECT movie_id FROM movies) AND user_id IN (SELECT user_id FROM users)) FROM watch_history
UNION ALL
SELECT 'movie_streaming', count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)),
  count(*) FILTER (WHERE movie_id IN (SELECT movie_id FROM movies)) FROM movie_streaming
UNION ALL
SELECT 'user_preferences',
  count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)
                   OR (preferred_genre_id IS NOT NULL AND preferred_genre_id NOT IN (SELECT genre_id FROM genres))),
  count(*) FILTER (WHERE user_id IN (SELECT user_id FROM users)
                   AND (preferred_genre_id IS NULL OR preferred_genre_id IN (SELECT genre_id FROM genres)))
FROM user_preferences
