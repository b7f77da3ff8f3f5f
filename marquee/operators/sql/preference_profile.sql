WITH r AS (
  SELECT p.*, g.genre_name,
         row_number() OVER (PARTITION BY p.user_id ORDER BY p.preference_weight DESC NULLS FIRST, p.preference_id) AS k
  FROM user_preferences p LEFT JOIN genres g ON g.genre_id = p.preferred_genre_id
)
SELECT user_id,
  coalesce(list(genre_name ORDER BY k) FILTER (WHERE genre_name IS NOT NULL), []) AS genre_names,
  coalesce(list(preferred_franchise ORDER BY k) FILTER (WHERE preferred_franchise IS NOT NULL AND preferred_franchise <> ''), []) AS franchises,
  arg_min(preferred_language, k) FILTER (WHERE preferred_language IS NOT NULL AND preferred_language <> '') AS language,
  arg_min(preferred_country, k) FILTER (WHERE preferred_country IS NOT NULL AND preferred_country <> '') AS country,
  arg_min(preferred_age_rating, k) FILTER (WHERE preferred_age_rating IS NOT NULL AND preferred_age_rating <> '') AS age_rating,
  arg_min(min_runtime, k) FILTER (WHERE min_runtime IS NOT NULL) AS min_runtime,
  arg_min(max_runtime, k) FILTER (WHERE max_runtime IS NOT NULL) AS max_runtime,
  count(*) AS rows
FROM r GROUP BY user_id
