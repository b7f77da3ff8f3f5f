WITH r AS (
  SELECT p.*, g.genre_name FROM user_preferences p LEFT JOIN genres g ON g.genre_id = p.preferred_genre_id
),
f AS (SELECT DISTINCT ON (user_id) * FROM user_preferences ORDER BY user_id, preference_id)
SELECT a.user_id, a.genre_names, a.franchises, f.preferred_language AS language, f.preferred_country AS country,
       f.min_runtime, f.max_runtime, f.preferred_age_rating AS age_rating
FROM (
  SELECT user_id,
    coalesce(list(DISTINCT genre_name ORDER BY genre_name COLLATE "C") FILTER (WHERE genre_name IS NOT NULL), []) AS genre_names,
    coalesce(list(DISTINCT preferred_franchise ORDER BY preferred_franchise COLLATE "C")
             FILTER (WHERE preferred_franchise IS NOT NULL AND preferred_franchise <> ''), []) AS franchises
  FROM r GROUP BY user_id
) a JOIN f USING (user_id)
