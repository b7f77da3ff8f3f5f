WITH h AS (SELECT DISTINCT user_id FROM watch_history WHERE movie_id IN (SELECT movie_id FROM movies)),
p AS (SELECT DISTINCT user_id FROM user_preferences)
SELECT u.user_id, h.user_id IS NOT NULL AS has_history, p.user_id IS NOT NULL AS has_preferences,
  CASE WHEN h.user_id IS NOT NULL AND p.user_id IS NOT NULL THEN 'preference_collaborative'
       WHEN h.user_id IS NOT NULL THEN 'collaborative'
       WHEN p.user_id IS NOT NULL THEN 'preference_based' ELSE 'popular' END AS recommendation_type
FROM (SELECT DISTINCT user_id FROM users) u LEFT JOIN h USING (user_id) LEFT JOIN p USING (user_id)
