-- Each machine's latest log status (highest ts, then id), else its stored status.
WITH ranked AS (
  SELECT equipment_id, new_status, ts,
         row_number() OVER (PARTITION BY equipment_id ORDER BY ts DESC, id DESC) AS rn
  FROM status_logs
)
SELECT e.id, e.name,
       CASE WHEN r.equipment_id IS NOT NULL THEN r.new_status ELSE e.status END AS status,
       CASE WHEN r.equipment_id IS NOT NULL THEN 'log' ELSE 'stored' END AS source,
       r.ts AS last_change_ts
FROM equipment e LEFT JOIN ranked r ON r.equipment_id = e.id AND r.rn = 1
