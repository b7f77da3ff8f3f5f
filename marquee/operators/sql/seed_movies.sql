WITH v AS (
  SELECT DISTINCT w.* FROM watch_history w WHERE w.movie_id IN (SELECT movie_id FROM movies)
),
s AS (
  SELECT v.*, r.score,
         row_number() OVER (PARTITION BY v.user_id ORDER BY coalesce(r.score, 5) DESC, v.watched_date DESC,
                            v.watchhistory_id DESC) AS seed_rank
  FROM v LEFT JOIN ratings r ON r.user_id = v.user_id AND r.movie_id = v.movie_id
)
SELECT s.user_id, s.seed_rank::INT AS seed_rank, s.watchhistory_id, s.movie_id, m.title, s.score, s.watched_date
FROM s JOIN (SELECT DISTINCT movie_id, title FROM movies) m USING (movie_id)
WHERE s.seed_rank <= 5
