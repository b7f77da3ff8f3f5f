SELECT r.rating_id, r.user_id, r.movie_id, r.score, r.rated_at, m.title, m.poster_url
FROM ratings r JOIN (SELECT DISTINCT movie_id, title, poster_url FROM movies) m USING (movie_id)
