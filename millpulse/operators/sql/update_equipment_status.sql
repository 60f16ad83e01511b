-- Equipment with status replaced by the latest logged status where one exists.
WITH ranked AS (
  SELECT equipment_id, new_status,
         row_number() OVER (PARTITION BY equipment_id ORDER BY ts DESC, id DESC) AS rn
  FROM status_logs
)
SELECT e.id, e.name, e.equipment_type, e.location, e.installed_date,
       CASE WHEN r.equipment_id IS NOT NULL THEN r.new_status ELSE e.status END AS status
FROM equipment e LEFT JOIN ranked r ON r.equipment_id = e.id AND r.rn = 1
