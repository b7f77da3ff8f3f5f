-- include: _content_model
SELECT movie_id, rank::INT AS rank, other_id AS neighbor_id, round_even(score, 4) AS score
FROM ranked WHERE rank <= 20
