-- Machines whose stored status differs from their latest log entry's new status.
WITH ranked AS (
  SELECT equipment_id, new_status, ts,
         row_number() OVER (PARTITION BY equipment_id ORDER BY ts DESC, id DESC) AS rn
  FROM status_logs
)
SELECT e.id, e.status AS stored_status, r.new_status AS logged_status, r.ts AS last_change_ts
FROM equipment e JOIN ranked r ON r.equipment_id = e.id AND r.rn = 1
WHERE e.status IS DISTINCT FROM r.new_status
