-- include: _content_model
SELECT term, total, df, idf FROM vocab
