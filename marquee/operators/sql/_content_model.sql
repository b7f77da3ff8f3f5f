WITH m AS (SELECT DISTINCT * FROM movies),
nonempty AS (
  SELECT (SELECT count(*) FROM movies) > 0 AND (SELECT count(*) FROM genres) > 0
         AND (SELECT count(*) FROM movie_genres) > 0 AS ok
),
gn AS (
  SELECT movie_id, string_agg(n, ' ' ORDER BY n COLLATE "C") AS genres
  FROM (SELECT DISTINCT l.movie_id, regexp_replace(g.genre_name, '^\s+|\s+$', '', 'g') AS n
        FROM movie_genres l JOIN genres g USING (genre_id))
  GROUP BY movie_id
),
fr AS (
  SELECT DISTINCT ON (movie_id) movie_id, media_franchise, sequel_franchise
  FROM franchises ORDER BY movie_id, franchise_id
),
features AS (
  SELECT m.movie_id,
    regexp_replace(coalesce(m.title, ''), '^\s+|\s+$', '', 'g') AS title,
    regexp_replace(coalesce(m.original_title, ''), '^\s+|\s+$', '', 'g') AS original_title,
    regexp_replace(coalesce(m.overview, ''), '^\s+|\s+$', '', 'g') AS overview,
    regexp_replace(coalesce(m.language, ''), '^\s+|\s+$', '', 'g') AS language,
    regexp_replace(coalesce(m.country, ''), '^\s+|\s+$', '', 'g') AS country,
    regexp_replace(coalesce(m.age_rating, ''), '^\s+|\s+$', '', 'g') AS age_rating,
    coalesce(gn.genres, '') AS genres,
    regexp_replace(coalesce(fr.media_franchise, ''), '^\s+|\s+$', '', 'g') AS media_franchise,
    regexp_replace(coalesce(fr.sequel_franchise, ''), '^\s+|\s+$', '', 'g') AS sequel_franchise,
    m.runtime, m.release_year, m.average_rating::DOUBLE AS average_rating,
    m.popularity_score::DOUBLE AS popularity_score
  FROM m LEFT JOIN gn USING (movie_id) LEFT JOIN fr USING (movie_id), nonempty
  WHERE nonempty.ok
),
buckets AS (
  SELECT movie_id,
    CASE WHEN runtime BETWEEN 0 AND 80 THEN 'very_short' WHEN runtime > 80 AND runtime <= 100 THEN 'short'
         WHEN runtime > 100 AND runtime <= 120 THEN 'medium' WHEN runtime > 120 AND runtime <= 150 THEN 'long'
         WHEN runtime > 150 AND runtime <= 999 THEN 'epic' ELSE 'unknown' END AS runtime_bucket,
    CASE WHEN release_year BETWEEN 1880 AND 1990 THEN 'classic' WHEN release_year > 1990 AND release_year <= 2000 THEN '90s'
         WHEN release_year > 2000 AND release_year <= 2010 THEN '2000s' WHEN release_year > 2010 AND release_year <= 2018 THEN '2010s'
         WHEN release_year > 2018 AND release_year <= 2023 THEN 'late_2010s' WHEN release_year > 2023 AND release_year <= 2030 THEN 'recent'
         ELSE 'unknown' END AS year_bucket,
    CASE WHEN average_rating BETWEEN 0 AND 5 THEN 'low' WHEN average_rating > 5 AND average_rating <= 7 THEN 'mid'
         WHEN average_rating > 7 AND average_rating <= 8.4 THEN 'high' WHEN average_rating > 8.4 AND average_rating <= 10 THEN 'elite'
         ELSE 'unknown' END AS rating_bucket,
    CASE WHEN popularity_score BETWEEN 0 AND 10 THEN 'niche' WHEN popularity_score > 10 AND popularity_score <= 40 THEN 'known'
         WHEN popularity_score > 40 AND popularity_score <= 80 THEN 'popular'
         WHEN popularity_score > 80 AND popularity_score <= 999999 THEN 'blockbuster' ELSE 'unknown' END AS popularity_bucket
  FROM m
),
documents AS (
  SELECT f.movie_id, array_to_string(list_filter(flatten([
      CASE WHEN f.media_franchise <> '' AND lower(f.media_franchise) <> 'none'
           THEN list_transform(range(15), lambda x: replace(f.media_franchise, ' ', '_')) ELSE [] END,
      CASE WHEN f.sequel_franchise <> '' AND lower(f.sequel_franchise) <> 'none'
           THEN list_transform(range(12), lambda x: replace(f.sequel_franchise, ' ', '_')) ELSE [] END,
      list_transform(range(3), lambda x: f.title),
      [f.original_title],
      flatten(list_transform(list_filter(regexp_split_to_array(f.genres, '\s+'), lambda w: w <> ''),
                             lambda w: list_transform(range(12), lambda x: w))),
      list_transform(range(8), lambda x: f.age_rating),
      CASE WHEN b.runtime_bucket <> 'unknown' THEN list_transform(range(6), lambda x: b.runtime_bucket) ELSE [] END,
      [f.overview],
      list_transform(range(2), lambda x: f.language),
      [b.year_bucket, b.rating_bucket, b.popularity_bucket]
    ]), lambda p: p <> ''), ' ') AS document
  FROM features f JOIN buckets b USING (movie_id)
),
toks AS (
  SELECT movie_id, list_filter(regexp_extract_all(lower(replace(document, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]{2,}'),
                               lambda t: NOT list_contains({stop_words}, t)) AS t
  FROM documents
),
grams AS (
  SELECT movie_id, unnest(list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))) AS term
  FROM toks
),
term_counts AS (SELECT movie_id, term, count(*) AS count FROM grams GROUP BY ALL),
vocab AS (
  SELECT term, total, df, ln((1 + (SELECT count(*) FROM features)) / (1 + df)) + 1 AS idf
  FROM (SELECT term, sum(count)::BIGINT AS total, count(*) AS df FROM term_counts GROUP BY term)
  ORDER BY total DESC, term COLLATE "C" LIMIT 7000
),
weights AS (
  SELECT movie_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight
  FROM (SELECT c.movie_id, c.term, c.count * v.idf AS raw FROM term_counts c JOIN vocab v USING (term))
),
pairs AS (
  SELECT a.movie_id, b.movie_id AS other_id, sum(a.weight * b.weight) AS score
  FROM weights a JOIN weights b ON a.term = b.term AND a.movie_id <> b.movie_id
  GROUP BY ALL HAVING sum(a.weight * b.weight) >= 0.10
),
keys AS (SELECT movie_id, lower(title) AS tkey FROM features),
ranked AS (
  SELECT p.movie_id, p.other_id, p.score,
         row_number() OVER (PARTITION BY p.movie_id ORDER BY round(p.score, 10) DESC, p.other_id) AS rank
  FROM pairs p JOIN keys ka ON ka.movie_id = p.movie_id JOIN keys kb ON kb.movie_id = p.other_id
  WHERE ka.tkey <> kb.tkey
)
