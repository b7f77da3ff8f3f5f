-- include: _content_model
SELECT movie_id, term, weight FROM weights
