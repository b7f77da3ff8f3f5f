-- include: _content_model
SELECT movie_id, term, count FROM term_counts
