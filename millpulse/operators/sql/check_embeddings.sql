-- Missing, orphaned, wrong-length, NaN-holding and all-zero reason vectors.
SELECT id AS status_log_id, 'missing' AS problem FROM status_logs
WHERE reason IS NOT NULL AND id NOT IN (SELECT status_log_id FROM status_log_embeddings)
UNION ALL
SELECT status_log_id, 'orphan' FROM status_log_embeddings WHERE status_log_id NOT IN (SELECT id FROM status_logs)
UNION ALL
SELECT status_log_id, 'wrong_dim' FROM status_log_embeddings WHERE len(embedding) <> 64
UNION ALL
SELECT status_log_id, 'nan' FROM status_log_embeddings WHERE list_bool_or(list_transform(embedding, lambda x: isnan(x)))
UNION ALL
SELECT status_log_id, 'zero' FROM status_log_embeddings
WHERE coalesce(list_bool_and(list_transform(embedding, lambda x: x = 0)), true)
