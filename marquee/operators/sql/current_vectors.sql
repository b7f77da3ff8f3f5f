SELECT namespace, ref_id, arg_max(vector_id, (embedded_at, vector_id)) AS vector_id, max(embedded_at) AS embedded_at,
       arg_max(embedding, (embedded_at, vector_id)) AS embedding
FROM (SELECT DISTINCT * FROM vectors)
WHERE embedding IS NOT NULL AND len(embedding) = 32 AND list_any_value(list_filter(embedding, lambda x: x <> 0)) IS NOT NULL
GROUP BY ALL
