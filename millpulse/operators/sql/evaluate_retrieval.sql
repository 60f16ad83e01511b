-- Best rank and similarity of each case's expected reason, and whether both pass.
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
), ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, status_log_id) AS rank
  FROM scored s WHERE similarity >= 0.0
), found AS (
  SELECT k.case_id, arg_min(r.rank, r.rank) AS best_rank, arg_min(r.similarity, r.rank) AS similarity
  FROM retrieval_cases k
  JOIN ranked r ON r.query_id = k.query_id
  JOIN corpus c ON c.status_log_id = r.status_log_id
  WHERE c.reason = k.expected_reason
  GROUP BY k.case_id
)
SELECT k.case_id, k.query_id, CAST(f.best_rank AS INTEGER) AS best_rank, f.similarity,
       coalesce(f.best_rank <= k.max_rank, false) AS rank_ok,
       coalesce(f.similarity >= 0.55, false) AS score_ok,
       coalesce(f.best_rank <= k.max_rank, false) AND coalesce(f.similarity >= 0.55, false) AS passed
FROM retrieval_cases k LEFT JOIN found f ON f.case_id = k.case_id
