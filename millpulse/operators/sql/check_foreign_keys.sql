-- Child keys without a parent row, with the number of child rows carrying them.
SELECT 'sensor_readings' AS child_table, equipment_id AS child_key, count(*) AS n_rows
FROM sensor_readings WHERE equipment_id NOT IN (SELECT id FROM equipment) GROUP BY equipment_id
UNION ALL
SELECT 'status_logs', equipment_id, count(*)
FROM status_logs WHERE equipment_id NOT IN (SELECT id FROM equipment) GROUP BY equipment_id
UNION ALL
SELECT 'production_counts', equipment_id, count(*)
FROM production_counts WHERE equipment_id NOT IN (SELECT id FROM equipment) GROUP BY equipment_id
UNION ALL
SELECT 'reading_selections', equipment_id, count(*)
FROM reading_selections WHERE equipment_id NOT IN (SELECT id FROM equipment) GROUP BY equipment_id
UNION ALL
SELECT 'status_log_embeddings', status_log_id, count(*)
FROM status_log_embeddings WHERE status_log_id NOT IN (SELECT id FROM status_logs) GROUP BY status_log_id
