-- Reason text prefixed with machine name and type.
SELECT l.id AS status_log_id, e.name || ' ' || e.equipment_type || ': ' || l.reason AS text
FROM status_logs l JOIN equipment e ON e.id = l.equipment_id
WHERE l.reason IS NOT NULL
