-- All transitions under display names, per machine, newest first.
SELECT id, equipment_id, ts AS changed_at, old_status AS status_before,
       new_status AS status_after, reason
FROM status_logs
ORDER BY equipment_id ASC, changed_at DESC, id DESC
