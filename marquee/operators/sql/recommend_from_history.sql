-- include: _content_model
, watched AS (SELECT DISTINCT user_id, movie_id FROM watch_history),
known AS (SELECT DISTINCT w.* FROM watch_history w WHERE w.movie_id IN (SELECT movie_id FROM movies)),
cohort AS (
  SELECT DISTINCT user_id FROM known
  WHERE user_id IN (SELECT user_id FROM users) AND user_id NOT IN (SELECT user_id FROM user_preferences)
),
seeds AS (
  SELECT * FROM (
    SELECT k.user_id, k.movie_id, r.score AS seed_score, t.title,
           row_number() OVER (PARTITION BY k.user_id ORDER BY coalesce(r.score, 5) DESC, k.watched_date DESC, k.watchhistory_id DESC) AS seed_rank
    FROM known k LEFT JOIN ratings r ON r.user_id = k.user_id AND r.movie_id = k.movie_id
    JOIN (SELECT DISTINCT movie_id, title FROM movies) t ON t.movie_id = k.movie_id
    WHERE k.user_id IN (SELECT user_id FROM cohort)
  ) WHERE seed_rank <= 5
),
props AS (
  SELECT s.user_id, s.seed_rank, n.rank AS nrank, n.other_id AS movie_id, round_even(n.score, 4)::DECIMAL(12, 4) AS sim,
         coalesce(s.seed_score, 3)::DECIMAL(8, 4) / 5 AS mult, s.title
  FROM seeds s JOIN ranked n ON n.movie_id = s.movie_id AND n.rank <= 10
  WHERE NOT EXISTS (SELECT 1 FROM watched w WHERE w.user_id = s.user_id AND w.movie_id = n.other_id)
),
cand AS (
  SELECT user_id, movie_id, sum(sim * mult)::DOUBLE AS weight,
         arg_min(sim, (seed_rank, nrank))::DOUBLE AS similarity_score, arg_min(title, (seed_rank, nrank)) AS source,
         min((seed_rank, nrank)) AS first
  FROM props GROUP BY ALL
)
SELECT user_id, rank::INT AS rank, movie_id, similarity_score, source, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, first) AS rank FROM cand
) WHERE rank <= 10
