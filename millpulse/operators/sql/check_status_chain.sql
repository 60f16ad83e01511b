-- Entries whose old status is not the previous entry's new status ('running' first).
WITH seq AS (
  SELECT id, equipment_id, ts, old_status,
         coalesce(lag(new_status) OVER (PARTITION BY equipment_id ORDER BY ts, id), 'running')
           AS expected_old_status
  FROM status_logs
)
SELECT id, equipment_id, ts, old_status, expected_old_status
FROM seq WHERE old_status <> expected_old_status
