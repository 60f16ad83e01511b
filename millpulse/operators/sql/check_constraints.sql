-- NOT NULL and primary-key violations as the declared schema states them.
SELECT * FROM (
SELECT 'equipment' AS table_name, 'not_null:id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM equipment
UNION ALL
SELECT 'equipment' AS table_name, 'not_null:name' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM equipment
UNION ALL
SELECT 'equipment' AS table_name, 'not_null:equipment_type' AS rule, count(*) FILTER (WHERE equipment_type IS NULL) AS violations FROM equipment
UNION ALL
SELECT 'equipment' AS table_name, 'not_null:location' AS rule, count(*) FILTER (WHERE location IS NULL) AS violations FROM equipment
UNION ALL
SELECT 'equipment' AS table_name, 'not_null:installed_date' AS rule, count(*) FILTER (WHERE installed_date IS NULL) AS violations FROM equipment
UNION ALL
SELECT 'equipment' AS table_name, 'not_null:status' AS rule, count(*) FILTER (WHERE status IS NULL) AS violations FROM equipment
UNION ALL
SELECT 'equipment', 'primary_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM equipment WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'sensor_readings' AS table_name, 'not_null:id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'not_null:equipment_id' AS rule, count(*) FILTER (WHERE equipment_id IS NULL) AS violations FROM sensor_readings
UNION ALL
SELECT 'sensor_readings' AS table_name, 'not_null:ts' AS rule, count(*) FILTER (WHERE ts IS NULL) AS violations FROM sensor_readings
UNION ALL
SELECT 'sensor_readings', 'primary_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM sensor_readings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'status_logs' AS table_name, 'not_null:id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM status_logs
UNION ALL
SELECT 'status_logs' AS table_name, 'not_null:equipment_id' AS rule, count(*) FILTER (WHERE equipment_id IS NULL) AS violations FROM status_logs
UNION ALL
SELECT 'status_logs' AS table_name, 'not_null:ts' AS rule, count(*) FILTER (WHERE ts IS NULL) AS violations FROM status_logs
UNION ALL
SELECT 'status_logs' AS table_name, 'not_null:old_status' AS rule, count(*) FILTER (WHERE old_status IS NULL) AS violations FROM status_logs
UNION ALL
SELECT 'status_logs' AS table_name, 'not_null:new_status' AS rule, count(*) FILTER (WHERE new_status IS NULL) AS violations FROM status_logs
UNION ALL
SELECT 'status_logs', 'primary_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM status_logs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'status_log_embeddings' AS table_name, 'not_null:status_log_id' AS rule, count(*) FILTER (WHERE status_log_id IS NULL) AS violations FROM status_log_embeddings
UNION ALL
SELECT 'status_log_embeddings' AS table_name, 'not_null:embedding' AS rule, count(*) FILTER (WHERE embedding IS NULL) AS violations FROM status_log_embeddings
UNION ALL
SELECT 'status_log_embeddings', 'primary_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM status_log_embeddings WHERE status_log_id IS NOT NULL GROUP BY status_log_id HAVING count(*) > 1)
) WHERE violations > 0
