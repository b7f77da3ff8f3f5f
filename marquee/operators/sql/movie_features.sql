-- include: _content_model
SELECT * FROM features
