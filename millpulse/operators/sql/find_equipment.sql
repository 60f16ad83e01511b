-- One row per exact name: the lowest-id machine with it, its colour and the name count.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY id) AS rn,
         count(*) OVER (PARTITION BY name) AS duplicates
  FROM equipment
)
SELECT name, id, equipment_type, location, status,
       CASE status WHEN 'running' THEN 'green' WHEN 'stopped' THEN 'gray'
                   WHEN 'maintenance' THEN 'orange' WHEN 'fault' THEN 'red' ELSE 'gray' END AS colour,
       duplicates
FROM ranked WHERE rn = 1
