-- include: _content_model
, known AS (SELECT DISTINCT w.* FROM watch_history w WHERE w.movie_id IN (SELECT movie_id FROM movies)),
firsts AS (SELECT user_id, movie_id, min(watched_date) AS since FROM known GROUP BY ALL),
past AS (SELECT * FROM firsts WHERE since < TIMESTAMP '2026-01-01'),
fresh AS (SELECT * FROM firsts WHERE since >= TIMESTAMP '2026-01-01' AND user_id IN (SELECT user_id FROM past)),
people AS (SELECT user_id, count(*) AS future FROM fresh GROUP BY ALL),
seeds AS (
  SELECT * FROM (
    SELECT k.user_id, k.movie_id, r.score AS seed_score,
           row_number() OVER (PARTITION BY k.user_id ORDER BY coalesce(r.score, 5) DESC, k.watched_date DESC, k.watchhistory_id DESC) AS seed_rank
    FROM known k LEFT JOIN ratings r ON r.user_id = k.user_id AND r.movie_id = k.movie_id AND r.rated_at < TIMESTAMP '2026-01-01'
    WHERE k.user_id IN (SELECT user_id FROM people) AND k.watched_date < TIMESTAMP '2026-01-01'
  ) WHERE seed_rank <= 5
),
cand AS (
  SELECT s.user_id, n.other_id AS movie_id,
         sum(round_even(n.score, 4)::DECIMAL(12, 4) * (coalesce(s.seed_score, 3)::DECIMAL(8, 4) / 5))::DOUBLE AS weight,
         min((s.seed_rank, n.rank)) AS first
  FROM seeds s JOIN ranked n ON n.movie_id = s.movie_id AND n.rank <= 10
  WHERE NOT EXISTS (SELECT 1 FROM past w WHERE w.user_id = s.user_id AND w.movie_id = n.other_id)
  GROUP BY ALL
),
catalog AS (
  SELECT movie_id, row_number() OVER (ORDER BY popularity_score DESC NULLS FIRST, average_rating DESC NULLS FIRST, movie_id) AS place
  FROM (SELECT DISTINCT movie_id, popularity_score, average_rating FROM movies)
),
lists AS (
  SELECT user_id, 'history' AS recommender, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, first) AS rank FROM cand
  UNION ALL
  SELECT p.user_id, 'popular', c.movie_id, row_number() OVER (PARTITION BY p.user_id ORDER BY c.place)
  FROM people p CROSS JOIN catalog c WHERE NOT EXISTS (SELECT 1 FROM past w WHERE w.user_id = p.user_id AND w.movie_id = c.movie_id)
),
hits AS (
  SELECT l.*, CASE WHEN f.movie_id IS NOT NULL THEN l.rank END AS hit
  FROM lists l LEFT JOIN fresh f ON f.user_id = l.user_id AND f.movie_id = l.movie_id WHERE l.rank <= 10
)
SELECT p.user_id, k.recommender, count(h.movie_id)::INT AS listed, p.future, count(h.hit)::INT AS hits, min(h.hit)::INT AS first_hit
FROM people p CROSS JOIN (VALUES ('history'), ('popular')) k (recommender)
LEFT JOIN hits h ON h.user_id = p.user_id AND h.recommender = k.recommender
GROUP BY ALL
