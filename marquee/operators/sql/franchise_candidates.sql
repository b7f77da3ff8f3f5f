WITH child AS (
  SELECT DISTINCT p.user_id FROM user_preferences p JOIN genres g ON g.genre_id = p.preferred_genre_id
  WHERE g.genre_name IN ('Animation', 'Family', 'Adventure', 'Comedy')
),
pf AS (SELECT DISTINCT user_id, preferred_franchise AS name FROM user_preferences
       WHERE preferred_franchise IS NOT NULL AND preferred_franchise <> ''),
hits AS (
  SELECT pf.user_id, f.movie_id, arg_min(f.media_franchise, f.franchise_id) AS franchise
  FROM pf JOIN franchises f ON f.media_franchise = pf.name GROUP BY ALL
),
m AS (SELECT DISTINCT * FROM movies),
ok AS (
  SELECT h.*, m.popularity_score, m.average_rating FROM hits h JOIN m USING (movie_id)
  WHERE h.user_id NOT IN (SELECT user_id FROM child) OR (m.age_rating IS NOT NULL AND m.age_rating NOT IN ('R', 'NC-17'))
)
SELECT user_id, rank::INT AS rank, movie_id, franchise FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY popularity_score DESC NULLS FIRST,
                               average_rating DESC NULLS FIRST, movie_id) AS rank FROM ok
) WHERE rank <= 15
