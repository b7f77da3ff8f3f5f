WITH told AS (
  SELECT DISTINCT chat_id, user_id, created_at, unnest(movie_ids) AS movie_id FROM chat_messages
  WHERE role = 'assistant' AND user_id IS NOT NULL
),
seen AS (SELECT DISTINCT * FROM watch_history)
SELECT s.watchhistory_id, s.user_id, s.movie_id, s.watched_date,
  arg_max(t.chat_id, (t.created_at, t.chat_id)) AS chat_id, max(t.created_at) AS recommended_at,
  count(DISTINCT t.chat_id) AS messages,
  NOT EXISTS (SELECT 1 FROM seen e WHERE e.user_id = s.user_id AND e.movie_id = s.movie_id
              AND (e.watched_date, e.watchhistory_id) < (s.watched_date, s.watchhistory_id)) AS first_viewing
FROM seen s JOIN told t ON t.user_id = s.user_id AND t.movie_id = s.movie_id
  AND t.created_at < s.watched_date AND t.created_at >= s.watched_date - INTERVAL 30 DAYS
GROUP BY s.watchhistory_id, s.user_id, s.movie_id, s.watched_date
