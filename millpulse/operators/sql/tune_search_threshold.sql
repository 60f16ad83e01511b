-- Successful cases and hits of all searches at thresholds from 0.00 to 0.95.
WITH corpus AS (
  SELECT v.status_log_id, l.reason, CAST(v.embedding AS DOUBLE[]) AS cv
  FROM status_log_embeddings v JOIN status_logs l ON l.id = v.status_log_id JOIN equipment e ON e.id = l.equipment_id
  WHERE NOT list_bool_or(list_transform(v.embedding, lambda x: isnan(x)))
), scored AS (
  SELECT q.query_id, c.status_log_id, c.reason,
         CASE WHEN list_dot_product(qv, qv) = 0 OR list_dot_product(cv, cv) = 0 THEN 0.0
              ELSE list_dot_product(qv, cv) / (sqrt(list_dot_product(qv, qv)) * sqrt(list_dot_product(cv, cv))) END AS similarity
  FROM (SELECT query_id, CAST(embedding AS DOUBLE[]) AS qv FROM search_queries) q JOIN corpus c ON len(qv) = len(cv)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, status_log_id) AS rank
  FROM scored WHERE similarity >= 0
), best AS (
  SELECT c.case_id, c.max_rank, min(r.rank) AS rank, arg_min(r.similarity, r.rank) AS similarity
  FROM retrieval_cases c JOIN ranked r ON r.query_id = c.query_id AND r.reason = c.expected_reason
  GROUP BY c.case_id, c.max_rank
), steps AS (SELECT CAST(i / 20.0 AS DECIMAL(3, 2)) AS threshold FROM range(20) t(i))
SELECT threshold, (SELECT count(*) FROM retrieval_cases) AS cases,
       (SELECT count(*) FROM best WHERE rank <= max_rank AND similarity >= CAST(threshold AS DOUBLE)) AS passed,
       (SELECT count(*) FROM scored WHERE similarity >= CAST(threshold AS DOUBLE)) AS hits,
       (SELECT count(*) FROM scored WHERE similarity >= CAST(threshold AS DOUBLE)) / (SELECT count(*) FROM search_queries) AS hits_per_query
FROM steps
