-- Whether each table's ids run exactly from 1 to its row count.
SELECT *, n_rows = 0 OR (min_id = 1 AND max_id = n_rows AND n_distinct = n_rows) AS dense FROM (
SELECT 'equipment' AS table_name, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id, count(DISTINCT id) AS n_distinct FROM equipment
UNION ALL
SELECT 'sensor_readings' AS table_name, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id, count(DISTINCT id) AS n_distinct FROM sensor_readings
UNION ALL
SELECT 'status_logs' AS table_name, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id, count(DISTINCT id) AS n_distinct FROM status_logs
UNION ALL
SELECT 'production_counts' AS table_name, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id, count(DISTINCT id) AS n_distinct FROM production_counts
)
