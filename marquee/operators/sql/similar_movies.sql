-- include: _content_model
SELECT r.movie_id, r.rank::INT AS rank, r.other_id AS neighbor_id, t.title AS neighbor_title,
       round_even(r.score, 4) AS score
FROM ranked r JOIN (SELECT DISTINCT movie_id, title FROM movies) t ON t.movie_id = r.other_id
WHERE r.rank <= 5
