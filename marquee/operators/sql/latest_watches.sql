WITH v AS (
  SELECT DISTINCT w.* FROM watch_history w WHERE w.movie_id IN (SELECT movie_id FROM movies)
),
p AS (SELECT user_id, movie_id, max(watched_date) AS watched_date, count(DISTINCT watchhistory_id) AS views
      FROM v GROUP BY ALL),
g AS (
  SELECT l.movie_id, string_agg(g.genre_name, ', ' ORDER BY g.genre_name COLLATE "C") AS genres
  FROM (SELECT DISTINCT movie_id, genre_id FROM movie_genres) l JOIN genres g USING (genre_id)
  GROUP BY l.movie_id
)
SELECT p.user_id, p.movie_id, p.watched_date, p.views, m.title, m.release_year, coalesce(g.genres, '') AS genres,
       r.score
FROM p JOIN (SELECT DISTINCT movie_id, title, release_year FROM movies) m USING (movie_id)
LEFT JOIN g USING (movie_id)
LEFT JOIN ratings r ON r.user_id = p.user_id AND r.movie_id = p.movie_id
