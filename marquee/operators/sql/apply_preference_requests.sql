WITH r AS (
  SELECT DISTINCT request_id, received_at, route, body FROM api_requests
  WHERE route IN ('POST /preferences', 'DELETE /preferences') AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
ev AS (
  SELECT request_id, received_at, route,
    CASE WHEN route = 'POST /preferences' AND json_type(body, '$.User_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.User_id')::BIGINT
         WHEN route = 'DELETE /preferences' AND json_type(body, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.user_id')::BIGINT END AS user_id,
    body
  FROM r
),
clears AS (SELECT user_id, max((received_at, request_id)) AS last_clear FROM ev WHERE route = 'DELETE /preferences' AND user_id IS NOT NULL GROUP BY user_id),
adds AS (
  SELECT (SELECT coalesce(max(preference_id), 0) FROM user_preferences) + row_number() OVER (ORDER BY received_at, request_id) AS preference_id,
    user_id,
    CASE WHEN json_type(body, '$.Preferred_Genre_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.Preferred_Genre_id')::BIGINT END AS preferred_genre_id,
    CASE WHEN json_type(body, '$.Preferred_Language') = 'VARCHAR' THEN json_extract_string(body, '$.Preferred_Language') END AS preferred_language,
    CASE WHEN json_type(body, '$.Preferred_Country') = 'VARCHAR' THEN json_extract_string(body, '$.Preferred_Country') END AS preferred_country,
    CASE WHEN json_type(body, '$.Min_Runtime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.Min_Runtime') AS INT) END AS min_runtime,
    CASE WHEN json_type(body, '$.Max_Runtime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.Max_Runtime') AS INT) END AS max_runtime,
    CASE WHEN json_type(body, '$.Preferred_Age_Rating') = 'VARCHAR' THEN json_extract_string(body, '$.Preferred_Age_Rating') END AS preferred_age_rating,
    CASE WHEN json_type(body, '$.Preference_Weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(json_extract(body, '$.Preference_Weight')::DOUBLE, 2) AS DECIMAL(4, 2)) END AS preference_weight,
    received_at AS created_at,
    CASE WHEN json_type(body, '$.Preferred_Franchise') = 'VARCHAR' THEN json_extract_string(body, '$.Preferred_Franchise') END AS preferred_franchise,
    (received_at, request_id) AS at
  FROM ev WHERE route = 'POST /preferences' AND user_id IS NOT NULL
)
SELECT p.* FROM user_preferences p WHERE p.user_id NOT IN (SELECT user_id FROM clears)
UNION ALL
SELECT a.preference_id, a.user_id, a.preferred_genre_id, a.preferred_language, a.preferred_country, a.min_runtime,
       a.max_runtime, a.preferred_age_rating, a.preference_weight, a.created_at, a.preferred_franchise
FROM adds a LEFT JOIN clears c USING (user_id) WHERE c.last_clear IS NULL OR a.at > c.last_clear
