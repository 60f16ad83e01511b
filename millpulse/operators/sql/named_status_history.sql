-- Transitions of known machines with the machine name, newest first.
SELECT l.id, l.equipment_id, e.name, l.ts, l.old_status, l.new_status, l.reason
FROM status_logs l JOIN equipment e ON e.id = l.equipment_id
ORDER BY l.ts DESC, l.id DESC
