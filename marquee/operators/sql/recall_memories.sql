WITH cur AS (
  SELECT namespace, ref_id, arg_max(embedding, (embedded_at, vector_id)) AS e
  FROM (SELECT DISTINCT * FROM vectors)
  WHERE embedding IS NOT NULL AND len(embedding) = 32 AND len(list_filter(embedding, lambda x: x <> 0)) > 0
  GROUP BY ALL
),
asks AS (
  SELECT DISTINCT request_id, user_id
  FROM api_requests
  WHERE route = 'POST /assistant/ask' AND status = 200
),
q AS (SELECT a.request_id, a.user_id, c.e FROM asks a JOIN cur c ON c.namespace = 'queries' AND c.ref_id = a.request_id
       WHERE a.user_id IS NOT NULL),
mem AS (
  SELECT c.ref_id AS chat_id, o.user_id, c.e FROM cur c
  JOIN (SELECT DISTINCT chat_id, user_id FROM chat_messages WHERE user_id IS NOT NULL) o ON o.chat_id = c.ref_id
  WHERE c.namespace = 'memories'
),
s AS (
  SELECT q.request_id, mem.chat_id,
         list_dot_product(q.e::DOUBLE[], mem.e::DOUBLE[]) / (sqrt(list_dot_product(q.e::DOUBLE[], q.e::DOUBLE[])) * sqrt(list_dot_product(mem.e::DOUBLE[], mem.e::DOUBLE[]))) AS score
  FROM q JOIN mem USING (user_id)
)
SELECT request_id, rank::INT AS rank, chat_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 10) DESC, chat_id) AS rank FROM s
) WHERE rank <= 3 AND score > 0.7
