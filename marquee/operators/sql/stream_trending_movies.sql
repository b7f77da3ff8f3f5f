WITH seen AS (
  SELECT DISTINCT user_id, movie_id, watched_date::DATE AS day FROM watch_history
  WHERE movie_id IN (SELECT movie_id FROM movies)
),
days AS (SELECT unnest(generate_series((SELECT min(day) FROM seen), (SELECT max(day) FROM seen), INTERVAL 1 DAY))::DATE AS day),
counted AS (
  SELECT d.day, s.movie_id, count(DISTINCT s.user_id) AS viewers
  FROM days d JOIN seen s ON s.day BETWEEN d.day - 6 AND d.day GROUP BY ALL
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY viewers DESC, movie_id))::INT AS rank, movie_id, viewers
FROM counted QUALIFY rank <= 10
