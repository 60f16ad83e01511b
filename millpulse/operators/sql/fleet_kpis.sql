-- Headline fleet figures over current statuses.
WITH ranked AS (
  SELECT equipment_id, new_status,
         row_number() OVER (PARTITION BY equipment_id ORDER BY ts DESC, id DESC) AS rn
  FROM status_logs
), cur AS (
  SELECT CASE WHEN r.equipment_id IS NOT NULL THEN r.new_status ELSE e.status END AS status
  FROM equipment e LEFT JOIN ranked r ON r.equipment_id = e.id AND r.rn = 1
)
SELECT count(*) AS total,
       count(*) FILTER (WHERE status = 'running') AS running,
       count(*) FILTER (WHERE status = 'stopped') AS stopped,
       count(*) FILTER (WHERE status = 'maintenance') AS maintenance,
       count(*) FILTER (WHERE status = 'fault') AS fault,
       count(*) FILTER (WHERE status IS NULL
                        OR status NOT IN ('running', 'stopped', 'maintenance', 'fault')) AS other,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE status = 'running')) / count(*) END AS running_share
FROM cur
