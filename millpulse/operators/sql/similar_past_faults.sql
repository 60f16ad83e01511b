-- For every open fault, the five past faults with the most similar reason vectors.
WITH iv AS (
  SELECT id AS log_id, equipment_id, new_status AS status, reason,
         date_diff('microsecond', ts, coalesce(lead(ts) OVER w, TIMESTAMP '2026-04-01 00:00:00')) / 60000000.0 AS minutes,
         lead(new_status) OVER w AS ended_by, lead(reason) OVER w AS ended_reason
  FROM status_logs WHERE ts < TIMESTAMP '2026-04-01 00:00:00'
  WINDOW w AS (PARTITION BY equipment_id ORDER BY ts, id)
), faults AS (
  SELECT iv.*, CAST(v.embedding AS DOUBLE[]) AS e
  FROM iv JOIN status_log_embeddings v ON v.status_log_id = iv.log_id
  WHERE iv.status = 'fault' AND NOT list_bool_or(list_transform(v.embedding, lambda x: x IS NULL OR isnan(x)))
    AND list_bool_or(list_transform(v.embedding, lambda x: x <> 0))
), pairs AS (
  SELECT n.log_id, n.equipment_id, p.log_id AS past_log_id, p.equipment_id AS past_equipment_id,
         list_dot_product(n.e, p.e) / (sqrt(list_dot_product(n.e, n.e)) * sqrt(list_dot_product(p.e, p.e))) AS similarity,
         p.reason, p.minutes, p.ended_by, p.ended_reason
  FROM faults n JOIN faults p ON len(n.e) = len(p.e) AND n.ended_by IS NULL AND p.ended_by <> 'fault'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY similarity DESC, past_log_id) AS rank FROM pairs
)
SELECT log_id, CAST(rank AS INTEGER) AS rank, equipment_id, past_log_id, past_equipment_id, similarity, reason, minutes,
       ended_by, ended_reason
FROM ranked WHERE rank <= 5
