-- Transition counts per machine type (NULL type for unknown machines).
SELECT e.equipment_type, l.old_status, l.new_status,
       count(*) AS transitions, count(DISTINCT l.equipment_id) AS machines
FROM status_logs l LEFT JOIN equipment e ON e.id = l.equipment_id
GROUP BY e.equipment_type, l.old_status, l.new_status
