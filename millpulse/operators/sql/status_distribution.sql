-- Machines and share per current status, per type and for the fleet (type NULL).
WITH ranked AS (
  SELECT equipment_id, new_status,
         row_number() OVER (PARTITION BY equipment_id ORDER BY ts DESC, id DESC) AS rn
  FROM status_logs
), cur AS (
  SELECT e.equipment_type,
         CASE WHEN r.equipment_id IS NOT NULL THEN r.new_status ELSE e.status END AS status
  FROM equipment e LEFT JOIN ranked r ON r.equipment_id = e.id AND r.rn = 1
), by_type AS (
  SELECT equipment_type, status, count(*) AS machines FROM cur GROUP BY equipment_type, status
), fleet AS (
  SELECT CAST(NULL AS VARCHAR) AS equipment_type, status, count(*) AS machines FROM cur GROUP BY status
)
SELECT equipment_type, status, machines,
       machines / sum(machines) OVER (PARTITION BY equipment_type) AS share FROM by_type
UNION ALL
SELECT equipment_type, status, machines, machines / sum(machines) OVER () AS share FROM fleet
