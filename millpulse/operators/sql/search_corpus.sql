-- Every reason vector with its log entry and machine name.
WITH corpus AS (
  SELECT v.status_log_id, l.equipment_id, e.name, l.ts, l.old_status || ' → ' || l.new_status AS transition,
         l.reason, v.embedding
  FROM status_log_embeddings v
  JOIN status_logs l ON l.id = v.status_log_id
  JOIN equipment e ON e.id = l.equipment_id
), pairs AS (
  SELECT q.query_id, c.status_log_id,
         CAST(q.embedding AS DOUBLE[]) AS qv, CAST(c.embedding AS DOUBLE[]) AS cv
  FROM search_queries q JOIN corpus c ON len(q.embedding) = len(c.embedding)
  WHERE NOT list_bool_or(list_transform(q.embedding, lambda x: isnan(x)))
    AND NOT list_bool_or(list_transform(c.embedding, lambda x: isnan(x)))
), scored AS (
  SELECT query_id, status_log_id,
         CASE WHEN list_dot_product(qv, qv) = 0 OR list_dot_product(cv, cv) = 0 THEN 0.0
              ELSE list_dot_product(qv, cv) / (sqrt(list_dot_product(qv, qv)) * sqrt(list_dot_product(cv, cv)))
         END AS similarity
  FROM pairs
)
SELECT status_log_id, equipment_id, name, ts, transition, reason, embedding FROM corpus
