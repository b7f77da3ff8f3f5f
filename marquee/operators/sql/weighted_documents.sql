-- include: _content_model
SELECT movie_id, document FROM documents
