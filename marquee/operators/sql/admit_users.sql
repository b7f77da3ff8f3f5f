WITH s AS (
  SELECT DISTINCT request_id, received_at, json_extract_string(body, '$.Username') AS username,
         json_extract_string(body, '$.Email') AS email
  FROM api_requests
  WHERE route = 'POST /register' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.Username') = 'VARCHAR' AND json_type(body, '$.Email') = 'VARCHAR'
),
rest AS (
  SELECT * FROM s WHERE username NOT IN (SELECT username FROM users) AND email NOT IN (SELECT email FROM users)
),
ok AS (
  SELECT * FROM rest r
  WHERE NOT EXISTS (SELECT 1 FROM rest e WHERE (e.username = r.username OR e.email = r.email)
                    AND (e.received_at, e.request_id) < (r.received_at, r.request_id))
)
SELECT request_id, (SELECT coalesce(max(user_id), 0) FROM users) + row_number() OVER (ORDER BY received_at, request_id) AS user_id,
       username, email, received_at AS created_at
FROM ok
