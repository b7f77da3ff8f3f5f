WITH v AS (
  SELECT DISTINCT w.* FROM watch_history w WHERE w.movie_id IN (SELECT movie_id FROM movies)
),
m AS (SELECT DISTINCT movie_id, title, poster_url FROM movies)
SELECT v.watchhistory_id, v.user_id, v.movie_id, v.watched_date, m.title, m.poster_url, r.score,
       (row_number() OVER (PARTITION BY v.user_id ORDER BY v.watched_date DESC, v.watchhistory_id DESC))::INT AS pos
FROM v JOIN m USING (movie_id) LEFT JOIN ratings r ON r.user_id = v.user_id AND r.movie_id = v.movie_id
