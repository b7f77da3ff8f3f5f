-- include: _content_model
SELECT r.movie_id, r.rank::INT AS rank, r.other_id AS neighbor_id, t.title, t.poster_url, t.release_year,
       CASE WHEN t.average_rating = 0 THEN NULL ELSE t.average_rating::DOUBLE END AS average_rating,
       round_even(r.score, 4) AS score
FROM ranked r JOIN m t ON t.movie_id = r.other_id
WHERE r.rank <= 5 AND r.movie_id IN (SELECT movie_id FROM movies)
