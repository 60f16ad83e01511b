-- Final live status: per machine seen in the log, its entry with the highest (ts, id).
WITH ranked AS (
  SELECT equipment_id, new_status, ts, id,
         row_number() OVER (PARTITION BY equipment_id ORDER BY ts DESC, id DESC) AS rn
  FROM status_logs
)
SELECT equipment_id, new_status AS status, ts AS last_change_ts, id AS last_log_id
FROM ranked WHERE rn = 1
